"""Entry points for the machine learning jobs."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions import fields
from gaugehouse.functions.utc import DAY
from gaugehouse.learning import anomaly, baseline, clustering, forecast, latency_fit
from gaugehouse.operators.messages import decode, select_payload_schema, valid
from gaugehouse.plans.common import AS_OF, scratch_path, stream_to_table
from gaugehouse.schemas import POSITION_COLUMNS
from gaugehouse.sources.datasets import load, open_topic
from gaugehouse.sources.scratch import save

logger = logging.getLogger(__name__)

LAST_FULL_DAY = (AS_OF - DAY).date()


def clipped_latency_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's latency baseline by 3-sigma clipping until convergence."""
    return baseline.compute_sigma_clipped_baseline(
        load(spark, folder, "telemetry_events")
    )


def learn_latency_from_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each model's fixed overhead and latency per prompt and completion token."""
    return latency_fit.fit_latency_to_tokens(load(spark, folder, "telemetry_events"))


def cluster_app_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster applications into five workload types by prompt size, completion size and latency."""
    profiles = clustering.build_app_profiles(load(spark, folder, "telemetry_events"))
    return clustering.cluster_profiles(profiles)


def learn_anomaly_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload the classifier, then score the topic and log evaluation metrics."""
    model_path = scratch_path(spark, "anomaly_model")
    anomaly.AnomalyModel.train(load(spark, folder, "telemetry_events")).save(
        spark, model_path
    )

    stream = open_topic(spark, folder, "telemetry_messages").stream()
    events = valid(decode(stream, select_payload_schema("model_metadata")))
    scored_stream = anomaly.AnomalyModel.load(spark, model_path).score(events)
    label = F.col(fields.ANOMALY).alias("label")
    predictions = stream_to_table(
        scored_stream.select(*POSITION_COLUMNS, label, "score", "predicted"),
        "anomaly_scores",
    )
    logger.info(
        "on the scored messages: %s",
        anomaly.compute_classification_metrics(predictions).first().asDict(),
    )
    return predictions


def forecast_token_demand(
    spark: SparkSession, folder: str, day: date = LAST_FULL_DAY
) -> DataFrame:
    """Forecast a day's hourly tokens per provider and log the error vs. a previous-day baseline."""
    demand = forecast.forecast_demand(load(spark, folder, "telemetry_events"), day)
    forecasts = save(demand, scratch_path(spark, "forecast"))
    logger.info(
        "absolute errors: %s",
        forecast.compute_forecast_errors(forecasts).first().asDict(),
    )
    return forecasts

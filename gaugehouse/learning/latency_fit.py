"""Estimate each model's fixed overhead and per-token latency with ordinary least squares."""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations_with_replacement

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions import fields
from gaugehouse.operators.metrics import suppress_small_groups

_VARIABLES = {
    "x": fields.PROMPT_TOKENS,
    "y": fields.COMPLETION_TOKENS,
    "z": fields.LATENCY,
}
_VARIABLE_PAIRS = list(combinations_with_replacement(_VARIABLES, 2))
_FIT_COLUMNS = ("base_ms", "ms_per_prompt_token", "ms_per_completion_token", "rmse_ms")
# A product of two longs can use a decimal's full precision, so its high and low digits are summed
# separately to avoid overflow.
_HALF = 10**19


def fit_latency_to_tokens(events: DataFrame) -> DataFrame:
    """Regress latency on prompt and completion tokens per model, excluding anomalous calls.

    A single aggregation computes exact sums of products. Each model's normal equations are then
    solved in rational arithmetic to avoid overflow and intermediate rounding. The intercept, rates
    and RMSE are null if and only if the model's (prompt, completion) token counts are collinear.
    """

    def solve_normal_equations(stats: dict) -> tuple:
        n = stats["training_rows"]
        sums = {name: int(stats[name]) for name in _VARIABLES}
        xx, xy, xz, yy, yz, zz = (
            n * (int(stats[f"{a}{b}_high"]) * _HALF + int(stats[f"{a}{b}_low"]))
            - sums[a] * sums[b]
            for a, b in _VARIABLE_PAIRS
        )
        if not (determinant := xx * yy - xy * xy):
            return (None,) * len(_FIT_COLUMNS)
        slope_x = Fraction(xz * yy - yz * xy, determinant)
        slope_y = Fraction(yz * xx - xz * xy, determinant)
        intercept = (sums["z"] - slope_x * sums["x"] - slope_y * sums["y"]) / n
        return (
            float(intercept),
            float(slope_x),
            float(slope_y),
            math.sqrt(zz - slope_x * xz - slope_y * yz) / n,
        )

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = batch.select(["model", "training_rows"])
            columns = zip(*map(solve_normal_equations, batch.to_pylist()), strict=True)
            for name, values in zip(_FIT_COLUMNS, columns, strict=True):
                fits = fits.append_column(name, pa.array(values, pa.float64()))
            yield fits

    terms = {name: name for name in _VARIABLES} | {
        f"{a}{b}_{half}": f"(CAST({a} AS DECIMAL(19)) * CAST({b} AS DECIMAL(19))) {operator} {_HALF}BD"
        for a, b in _VARIABLE_PAIRS
        for half, operator in (("high", "DIV"), ("low", "%"))
    }
    sum_exprs = [
        F.sum(F.expr(term).cast("decimal(28)")).alias(name)
        for name, term in terms.items()
    ]
    model_stats = (
        events.filter(F.isnotnull(fields.MODEL) & ~F.col(fields.ANOMALY))
        .filter(fields.has_valid_measurements())
        .select(fields.MODEL, *_VARIABLES.values())
        .toDF("model", *_VARIABLES)
        .groupBy("model")
        .agg(F.count("*").alias("training_rows"), *sum_exprs)
    )
    schema = ", ".join(
        [
            "model string",
            "training_rows long",
            *(f"{name} double" for name in _FIT_COLUMNS),
        ]
    )
    return suppress_small_groups(model_stats, "training_rows").mapInArrow(
        fit_batches, schema
    )

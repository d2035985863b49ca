"""Predefined queries that run the corpus operators on a directory of exported tables.

Queries return digests and counts instead of full text so that results are easy to compare.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.llm import (
    decontamination,
    licenses,
    packing,
    pii,
    secret_scan,
    simhash,
    substrings,
    tokens,
    toxicity,
)
from gaugehouse.llm.pii_examples import generate_synthetic_examples
from gaugehouse.llm.spans import SpanPattern

TOKENIZER_NAME = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table: ``documents``, ``labels``, ``benchmark`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate selecting the third of documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the held-out set."""
    labels = load(documents.sparkSession, data_dir, "labels")
    return toxicity.train(documents, labels.filter(~is_held_out()))


def build_token_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence, each with a CRC32 of its token IDs."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = tokens.tokenize(
        documents, tokenizer_path, END_OF_DOCUMENT_ID, packing.SequenceCapacity().tokens
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences and their most restrictive category."""
    licenses_df = licenses.scan_licenses(load(spark, data_dir, "documents"))
    return licenses_df.withColumns(
        {c: F.array_join(c, ",") for c in ("licenses", "sentence_ids")}
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    documents = load(spark, data_dir, "documents")
    scores = toxicity.score_documents(
        documents, train_toxicity_model(documents, data_dir)
    )
    return scores.select("doc_id", is_held_out().alias("held_out"), *scores.columns[1:])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and their maximum similarity."""
    documents = load(spark, data_dir, "documents")
    benchmark_items = load(spark, data_dir, "benchmark")
    return decontamination.find_leaks(documents, benchmark_items).select(
        "doc_id",
        "contaminated",
        "n_items",
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
        F.zeroifnull(F.array_max("leaks.similarity")).alias("similarity"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans detected in each document, with counts by verdict."""
    findings_df = secret_scan.scan_secrets(load(spark, data_dir, "documents"))
    verdicts = (
        secret_scan.LIVE,
        secret_scan.SHARED,
        secret_scan.EXAMPLE,
        secret_scan.PLACEHOLDER,
    )
    return findings_df.select(
        *_span_summary(secret_scan.PATTERNS), *_span_counts("verdict", verdicts)
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of the PII spans detected in each document."""
    findings_df = pii.find_pii(
        load(spark, data_dir, "documents"),
        pii.train(generate_synthetic_examples(spark)),
    )
    return findings_df.select(*_span_summary(pii.PATTERNS))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence ID and offset of every document piece."""
    return packing.pack_pieces(
        build_token_pieces(load(spark, data_dir, "documents"), tokenizer_dir).drop(
            "ids"
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum ID in its near-duplicate group."""
    groups = simhash.group_near_duplicates(load(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long repeated passages and return word counts and a digest of each cleaned text."""
    cleaned_df = substrings.remove_repeats(load(spark, data_dir, "documents"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_words", "n_removed", digest)


def _span_summary(patterns: Sequence[SpanPattern]) -> list[Column]:
    """Build the summary columns for a document's spans.

    Includes ``doc_id``, counts and a digest of the ``certain`` spans, and all spans formatted as
    ``kind:start:end``.
    """

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return [
        F.col("doc_id"),
        *_span_counts(
            "kind", [pattern.kind for pattern in patterns if pattern.certain]
        ),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["certain"])), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    ]


def _span_counts(field: str, values: Sequence[str]) -> list[Column]:
    field_values = F.col("spans")[field]
    counts = {
        value: F.size(field_values) - F.size(F.array_remove(field_values, value))
        for value in values
    }
    return [count.cast("long").alias(f"n_{value}") for value, count in counts.items()]

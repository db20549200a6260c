"""Readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents marked as high quality and non-toxic in ``labels``."""
    labels = read_corpus(spark, data_dir, "labels")
    return labels.filter("quality = 1 AND toxic = 0").select("doc_id")

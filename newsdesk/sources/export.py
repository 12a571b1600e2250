"""Exporting answers as text files and running ad-hoc SQL over the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',  # an inner quote is written doubled
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as comma-separated UTF-8 text with a header line per file.

    The folder is replaced. NULL is an empty field; text holding a comma,
    quote or line break is quoted with inner quotes doubled.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its header and the given column types."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)


def export_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def query_marts(spark: SparkSession, statement: str, content_mart: DataFrame, video_mart: DataFrame,
                args: dict | None = None) -> DataFrame:
    """Run a caller's Spark SQL over the marts, visible as ``content_mart`` and ``video_mart``.

    Named parameters (``:name``) are bound from ``args`` rather than pasted
    into the text.
    """
    content_mart.createOrReplaceTempView("content_mart")
    video_mart.createOrReplaceTempView("video_mart")
    return spark.sql(statement, args=args or None)

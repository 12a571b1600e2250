"""Hand-uploaded staff rosters.

Both rosters are read with an explicit all-text schema: goals stay as typed,
padding and case are kept, and repeated keys are not removed, because a
repeated key is a fact about the upload that the marts must reproduce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsdesk.sources import schemas


def _read(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.format(fmt).load(path)


def load_authors(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Author roster: ``username`` (byline), ``Main_Section``, ``goal`` (daily article goal)."""
    return _read(spark, path, schemas.AUTHORS, fmt)


def load_editors(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Editor roster: ``username`` (login), ``full_name``, ``Main_Section``, ``Destination`` (goal)."""
    return _read(spark, path, schemas.EDITORS, fmt)

"""Typed scans and full-replacement writes of the marketplace tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of Parquet
files).  Reads always pass the fixed schema, so Spark neither infers types
nor samples files, and filters and projections reach the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcart.schemas import ENTITY_KEYS, ENTITY_SCHEMAS, TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every record of one table, read with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """The marketplace tables under one folder, each read with its fixed schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return scan_table(self.spark, self.root, name)
        raise AttributeError(name)


def write_table(df: DataFrame, entity: str, root: str) -> None:
    """Replace an entity table in full, cast to its fixed schema."""
    schema = ENTITY_SCHEMAS[entity]
    typed = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.write.mode("overwrite").parquet(table_path(root, entity))


def _load_report(entity: str, raw: DataFrame) -> DataFrame:
    """rows_read / rows_written / duplicate_keys for one entity, as one small aggregate."""
    keys = list(ENTITY_KEYS[entity])
    # distinct rows with their copy counts, then per key, then one summary row
    rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("copies").alias("read"))
    return per_key.agg(
        F.lit(entity).alias("entity"),
        F.coalesce(F.sum("read"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_written"),
        F.count(F.when(F.col("n") > 1, True)).alias("duplicate_keys"),
    )


def load_entity_tables(spark: SparkSession, raw_root: str, out_root: str | None = None) -> DataFrame:
    """Load the six raw entity tables, cast them to their fixed schemas, drop exact
    duplicate rows and (when ``out_root`` is given) replace each stored entity table.

    Returns one row per entity with the rows read, the distinct rows written and the
    number of key values still held by more than one written row.  The raw tables
    are only read.
    """
    reports = []
    for entity in ENTITY_SCHEMAS:
        raw = scan_table(spark, raw_root, entity)
        if out_root is not None:
            write_table(raw.distinct(), entity, out_root)
        reports.append(_load_report(entity, raw))
    return reduce(DataFrame.unionByName, reports)

"""Reads of the corpus tables: the columns a job names, with their types settled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcart.session import work_dir
from hopcart.sources.tables import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a corpus folder with every column it has."""
    return spark.read.parquet(table_path(root, name))


def texts(documents: DataFrame) -> DataFrame:
    """(doc_id, text) of every row; a null text becomes empty, other columns are not read."""
    return documents.select(
        documents["doc_id"].cast("bigint").alias("doc_id"),
        F.coalesce(documents["text"].cast("string"), F.lit("")).alias("text"),
    )


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new table under the shared checkpoint folder and read it back.

    Unlike ``DataFrame.checkpoint`` it computes the rows a single time and keeps them
    as columns.  The files live as long as the folder's owner keeps checkpoints.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

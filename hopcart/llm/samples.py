"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopcart.llm.tables import texts


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents, chosen by a hash of doc_id.

    Rows without doc_id or label are left out; of several labels for a document the greatest counts.
    """
    chosen = (labels.where(labels["doc_id"].isNotNull() & labels[label].isNotNull())
              .groupBy(labels["doc_id"].cast("bigint").alias("doc_id"))
              .agg(F.max(labels[label].cast("int")).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return texts(documents).join(F.broadcast(chosen), "doc_id").select("text", "label")


def fold(doc_id: Column, folds: int) -> Column:
    """The part of the corpus a document belongs to, for holding documents out of training."""
    return F.crc32(doc_id.cast("string")) % folds

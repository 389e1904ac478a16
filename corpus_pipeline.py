"""The corpus pipeline: from raw documents to packed training sequences.

STAGES lists (name, stage) in order.  A stage is a function of (spark, docs, folder of the
corpus tables) and works on all documents that the one before it kept.  All but the last
return the columns they were given.  Null texts count as empty, empty documents are
rejected by the first stage, and an empty table stays empty to the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopcart.llm.decontamination import drop_contaminated
from hopcart.llm.near_duplicates import drop_near_duplicates
from hopcart.llm.packing import TOKENIZER, pack_documents
from hopcart.llm.quality import fit_quality, keep_good
from hopcart.llm.quality_rules import fit_rules, keep_by_rules
from hopcart.llm.tables import materialise, read_table
from hopcart.llm.tokens import tokenizer_file


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the fixed limits and every learned rule."""
    return keep_by_rules(docs, fit_rules(read_table(spark, root, "documents"), read_table(spark, root, "labels")))


def quality_classifier(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose lines are mostly good.  The model learns from the raw corpus, which still has bad ones."""
    return keep_good(docs, fit_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The remaining documents as pieces of training sequences."""
    return pack_documents(docs, tokenizer_file(TOKENIZER))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the corpus, writing each result before the next stage reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs

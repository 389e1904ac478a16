"""Token totals by source, language and tokenizer version, kept up to date by changes alone.

A store is a folder of committed batches.  Each batch holds a ledger (what every changed
document counts now) and signed deltas: minus what the document counted before, plus what
it counts now.  Totals are the sum of all deltas.  Only changed documents are tokenised; what
they counted before is looked up in the ledgers, which hold no texts.  A batch reads only batches before its own
and replaces its own folder: committing it again changes nothing.

Changes have doc_id, text, lang, source and ``change``: ``upsert`` (insert or revise) or
``delete``.  Null texts count as empty, null languages and sources form groups of their own,
rows without doc_id are documents that no later change can name.  If a batch names a
document more than once, a delete wins, then the longest count, then the greatest source
and language.  Deleting an unknown document changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcart.llm.tables import read_table
from hopcart.llm.tokens import encoder, tokenizer_file
from hopcart.session import work_dir

TOKENIZER = "word_bpe_49k.json"
_LEDGER = "doc_id bigint, source string, lang string, tokenizer string, tokens bigint, alive boolean, batch bigint"
_DELTA = "source string, lang string, tokenizer string, documents bigint, tokens bigint, batch bigint"


def _count(definition: str):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        for batch in batches:
            tokens = pa.array([len(encode(t.as_py())) // 4 for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in ("doc_id", "source", "lang", "alive")), tokens],
                                             ["doc_id", "source", "lang", "alive", "tokens"])

    return count


def _committed(spark: SparkSession, store: str, table: str, schema: str, before: int | None = None) -> DataFrame | None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{store}/{table}")
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    rows = spark.read.schema(schema).option("basePath", f"{store}/{table}").parquet(f"{store}/{table}")
    return rows if before is None else rows.where(F.col("batch") < before)


def commit_batch(changes: DataFrame, store: str, batch: int, definition: str, version: str) -> None:
    """Count the changed documents with the tokenizer ``definition``, named ``version``, and commit them as ``batch``.

    Batches are committed in ascending order; a later one must not exist yet when one is replaced.
    """
    spark = changes.sparkSession
    rows = changes.select(
        changes["doc_id"].cast("bigint").alias("doc_id"), changes["source"].cast("string").alias("source"),
        changes["lang"].cast("string").alias("lang"), (changes["change"] != "delete").alias("alive"),
        F.when(changes["change"] != "delete", changes["text"]).otherwise("").alias("text"))
    counted = rows.withColumn("text", F.coalesce("text", F.lit(""))).mapInArrow(
        _count(definition), "doc_id bigint, source string, lang string, alive boolean, tokens bigint")
    # rows without doc_id are kept apart by a key of their own
    key = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    last = F.struct((~F.col("alive")).alias("gone"), "tokens", "source", "lang")
    now = (counted.withColumn("nameless", key).groupBy("doc_id", "nameless").agg(F.max(last).alias("last"))
           .select("doc_id", "last.source", "last.lang", F.lit(version).alias("tokenizer"), "last.tokens",
                   (~F.col("last.gone")).alias("alive")))
    now.write.mode("overwrite").parquet(f"{store}/ledger/batch={batch}")
    now = spark.read.schema(_LEDGER).parquet(f"{store}/ledger/batch={batch}").drop("batch")
    signed = now.where("alive").select("source", "lang", "tokenizer", F.lit(1).alias("sign"), "tokens")
    ledger = _committed(spark, store, "ledger", _LEDGER, batch)
    latest = (ledger.join(now.select("doc_id").distinct(), "doc_id", "left_semi").groupBy("doc_id")
              .agg(F.max_by(F.struct("source", "lang", "tokenizer", "tokens", "alive"), "batch").alias("old"))
              .select("old.*").where("alive"))
    signed = signed.unionByName(latest.select("source", "lang", "tokenizer", F.lit(-1).alias("sign"), "tokens"))
    deltas = signed.groupBy("source", "lang", "tokenizer").agg(
        F.sum("sign").cast("bigint").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
    deltas.write.mode("overwrite").parquet(f"{store}/deltas/batch={batch}")


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """source, lang, tokenizer, documents, tokens: the sum of all committed deltas; emptied groups are left out."""
    deltas = _committed(spark, store, "deltas", _DELTA)
    if deltas is None:
        return spark.createDataFrame([], _DELTA).drop("batch")
    return (deltas.groupBy("source", "lang", "tokenizer")
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents > 0"))


def corpus_token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Commit every document of the corpus to a new store and return its totals."""
    store = work_dir(spark, "token-rollups")
    changes = read_table(spark, root, "documents").withColumn("change", F.lit("upsert"))
    commit_batch(changes, store, 1, tokenizer_file(TOKENIZER), TOKENIZER.removesuffix(".json"))
    return token_totals(spark, store)

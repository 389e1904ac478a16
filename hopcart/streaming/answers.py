"""Quotes that customers leave unanswered, found by joining the quote and decision streams.

Both queues are read as streams and merged into one stream of events keyed by
order id: a quote (its seq and received_at) or a decision (its decided_at).  A
grouped stateful function (ids hashed into a fixed number of groups) keeps the quotes
still waiting for an answer and the decisions that may still answer one of them:

* a quote is answered in time when a decision of its id falls in
  ``[received_at, received_at + timeout]``; it then leaves the state;
* once the event-time watermark passes ``received_at + timeout`` it stays flagged
  and leaves the state;
* a decision is kept only while a waiting or future quote could still be
  answered by it, i.e. while ``decided_at >= watermark - timeout``.

The state of an id therefore spans at most the timeout plus the watermark delay.
The watermark only decides what the state forgets; no row is dropped for being late.
A quote that comes after its decision was forgotten, or before a decision that is late,
is flagged, and the timeout is applied again when the flagged rows are read.

Each micro-batch writes a row for every quote whose status it changed (flagged,
or answered after an earlier provisional flag) into its own idempotent batch
folder; the table read back is the latest row per seq.  Its answer is looked up then,
from the decision log that has arrived: an answer can come any time later, and keeping
flagged quotes in state until then would let the state grow without bound.  The result
therefore depends only on what has arrived, not on its order or on where the stream stops.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from hopcart.plans.quoting import quoting_sql
from hopcart.schemas import QUEUE_SCHEMAS
from hopcart.session import folder_exists
from hopcart.sources.messages import decode_orders
from hopcart.sources.tables import Tables
from hopcart.streaming.common import StreamRun, batch_writer, event_time, read_queue
from hopcart.streaming.quoting import fixed_lookups, resolved_orders

QUOTE, DECISION = 0, 1

# How far behind the newest event of its queue a row usually comes.  The state is kept that
# much longer, so that few quotes are flagged only to be found answered when they are read.
USUAL_DELAY = "1 hour"

UNANSWERED_COLUMNS = ["seq", "id", "received_at", "answered_at", "late_answer"]

# DuckDB statement of the same result over whole tables, with the default 60-second timeout.
UNANSWERED_QUOTES_SQL = quoting_sql("""
, answer AS (
  SELECT q.seq, min(d.decided_at) AS answered_at
  FROM quotes q JOIN decision d ON d.order_id = q.id AND d.decided_at >= q.received_at
  GROUP BY q.seq)
SELECT q.seq, q.id, q.received_at, a.answered_at, a.answered_at IS NOT NULL AS late_answer
FROM quotes q LEFT JOIN answer a ON a.seq = q.seq
WHERE a.answered_at IS NULL OR a.answered_at > q.received_at + INTERVAL 60 SECOND
""")

# Order ids are hashed into this many state groups, so one Python call serves many ids
# with vectorised pandas steps.  It must stay the same across restarts of one checkpoint.
ID_BUCKETS = 1024

_FLAG_ROW = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("at_us", T.LongType()), T.StructField("flagged", T.BooleanType()),
])
_WAITING = T.StructType([
    T.StructField("q_seq", T.ArrayType(T.LongType())), T.StructField("q_id", T.ArrayType(T.StringType())),
    T.StructField("q_at", T.ArrayType(T.LongType())), T.StructField("q_shown", T.ArrayType(T.BooleanType())),
    T.StructField("d_id", T.ArrayType(T.StringType())), T.StructField("d_at", T.ArrayType(T.LongType())),
])


def _wall_micros(ts: str):
    """A zone-less timestamp as microseconds of its wall clock since 1970-01-01."""
    return F.unix_micros(event_time(ts))


def _from_wall_micros(c: str):
    return F.expr(f"timestampadd(MICROSECOND, {c}, TIMESTAMP_NTZ'1970-01-01 00:00:00')")


def _answers_within(timeout_us: int):
    def step(key, batches, state):
        waiting = pd.DataFrame({"seq": pd.Series(dtype="int64"), "id": pd.Series(dtype="object"),
                                "at": pd.Series(dtype="int64"), "shown": pd.Series(dtype="bool")})
        decided = pd.DataFrame({"id": pd.Series(dtype="object"), "at": pd.Series(dtype="int64")})
        if state.exists:
            q_seq, q_id, q_at, q_shown, d_id, d_at = state.get
            waiting = pd.DataFrame({"seq": pd.Series(q_seq, dtype="int64"), "id": pd.Series(q_id, dtype="object"),
                                    "at": pd.Series(q_at, dtype="int64"), "shown": pd.Series(q_shown, dtype="bool")})
            decided = pd.DataFrame({"id": pd.Series(d_id, dtype="object"), "at": pd.Series(d_at, dtype="int64")})
        new = [b for b in batches if len(b)]
        if new:
            ev = pd.concat(new, ignore_index=True)
            q = ev[ev["kind"] == QUOTE]
            waiting = pd.concat([waiting, pd.DataFrame({
                "seq": q["seq"].astype("int64"), "id": q["id"], "at": q["at_us"].astype("int64"), "shown": False})],
                ignore_index=True).drop_duplicates("seq", keep="first")
            d = ev[ev["kind"] == DECISION]
            decided = pd.concat([decided, pd.DataFrame({"id": d["id"], "at": d["at_us"].astype("int64")})],
                                ignore_index=True).drop_duplicates()
        watermark = state.getCurrentWatermarkMs() * 1000
        out = []
        if len(waiting):
            # the earliest decision of the same id at or after each waiting quote
            nearest = pd.merge_asof(
                waiting.sort_values("at"), decided.rename(columns={"at": "d"}).sort_values("d"),
                left_on="at", right_on="d", by="id", direction="forward")
            in_time = nearest["d"].notna() & (nearest["d"] <= nearest["at"] + timeout_us)
            settled = ~in_time & (watermark > nearest["at"] + timeout_us)
            retract = in_time & nearest["shown"]
            show = ~in_time & ~nearest["shown"]
            out.append(nearest.loc[retract | show, ["seq", "id", "at"]].assign(flagged=show[retract | show]))
            waiting = nearest.loc[~in_time & ~settled, ["seq", "id", "at"]].assign(shown=True)
        decided = decided[decided["at"] >= watermark - timeout_us]
        if not len(waiting) and not len(decided):
            state.remove()
        else:
            state.update((waiting["seq"].tolist(), waiting["id"].tolist(), waiting["at"].tolist(),
                          waiting["shown"].tolist(), decided["id"].tolist(), decided["at"].tolist()))
        if out and len(out[0]):
            yield out[0].rename(columns={"at": "at_us"})[[f.name for f in _FLAG_ROW.fields]]

    return step


def _events(spark: SparkSession, root: str, landing_messages: str | None, landing_decisions: str | None,
            files_per_batch: int | None) -> DataFrame:
    """One stream of quote and decision events keyed by order id; repeated queue rows may repeat."""
    lookups = fixed_lookups(Tables(spark, root))
    messages = decode_orders(read_queue(spark, "order_message", root, landing_messages, files_per_batch)
                             .withColumn("__arrival", event_time("received_at"))
                             .withWatermark("__arrival", USUAL_DELAY))
    quotes = resolved_orders(messages, lookups).select(
        "id", F.lit(QUOTE).alias("kind"), "seq", _wall_micros("received_at").alias("at_us"), "__arrival")
    decisions = (read_queue(spark, "decision", root, landing_decisions, files_per_batch)
                 .withColumn("__arrival", event_time("decided_at"))
                 .withWatermark("__arrival", USUAL_DELAY)
                 .select(F.col("order_id").alias("id"), F.lit(DECISION).alias("kind"), "seq",
                         _wall_micros("decided_at").alias("at_us"), "__arrival"))
    return quotes.unionByName(decisions)


def with_answer_times(flagged: DataFrame, decisions: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Adds each flagged quote's answer: the earliest decision of its id at or after
    received_at, with ``late_answer`` true when there is one.

    Times are cut into buckets of ``bucket_seconds`` so no id, however many quotes and
    decisions it has, is sorted in one task:

    1. within its (id, bucket), quotes and decisions are sorted newest first and a running
       minimum carries the earliest decision at or after each quote down to it (decisions
       sort before quotes at equal times);
    2. a quote with no such decision in its own bucket takes the earliest decision of the
       nearest later bucket of its id, found from one minimum per (id, bucket).

    Neither step pairs quotes with decisions.
    """
    width = F.lit(int(bucket_seconds * 1_000_000))
    d = (decisions.select(F.col("order_id").alias("id"), F.col("decided_at").alias("t"))
         .join(flagged.select("id"), "id", "left_semi")
         .withColumn("bucket", F.floor(_wall_micros("t") / width))
         .select("id", "bucket", "t", F.lit(DECISION).alias("kind"), F.lit(None).cast("bigint").alias("seq")))
    q = (flagged.select("id", F.col("received_at").alias("t"), F.lit(QUOTE + 2).alias("kind"), "seq")
         .withColumn("bucket", F.floor(_wall_micros("t") / width)))
    in_bucket = (Window.partitionBy("id", "bucket").orderBy(F.col("t").desc(), F.col("kind").asc())
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    near = (d.unionByName(q.select(*d.columns))
            .withColumn("near", F.min(F.when(F.col("kind") == DECISION, F.col("t"))).over(in_bucket))
            .where(F.col("kind") == QUOTE + 2))
    # earliest decision in any later bucket, per (id, bucket) holding a flagged quote
    firsts = d.groupBy("id", "bucket").agg(F.min("t").alias("first"), F.lit(DECISION).alias("kind"))
    wanted = q.select("id", "bucket").distinct().select(
        "id", "bucket", F.lit(None).cast(firsts.schema["first"].dataType).alias("first"),
        F.lit(QUOTE + 2).alias("kind"))
    later_first = (Window.partitionBy("id").orderBy(F.col("bucket").desc(), F.col("kind").desc())
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    later = (firsts.unionByName(wanted)
             .withColumn("later", F.min("first").over(later_first))
             .where(F.col("kind") == QUOTE + 2).select("id", "bucket", "later"))
    answered = F.coalesce(F.col("near"), F.col("later"))
    return (near.join(later, ["id", "bucket"], "left")
            .select("seq", "id", F.col("t").alias("received_at"), answered.alias("answered_at"),
                    answered.isNotNull().alias("late_answer")))


def flagged_quotes(spark: SparkSession, out: str) -> DataFrame:
    """The quotes whose latest status written by the stream is flagged."""
    schema = T.StructType([*_FLAG_ROW.fields, T.StructField("batch", T.LongType())])
    path = f"{out}/flags"
    rows = spark.read.schema(schema).parquet(path) if folder_exists(spark, path) else spark.createDataFrame([], schema)
    latest = rows.groupBy("seq").agg(F.max(F.struct("batch", "flagged", "id", "at_us")).alias("r"))
    return latest.where("r.flagged").select(
        "seq", F.col("r.id").alias("id"), _from_wall_micros("r.at_us").alias("received_at"))


def unanswered_quote_stream(spark: SparkSession, root: str, timeout_seconds: int = 60, out: str | None = None,
                            checkpoint: str | None = None, landing_messages: str | None = None,
                            landing_decisions: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Quotes whose customer did not answer within ``timeout_seconds``.

    A quote's answer is the earliest decision of its id decided at or after the quote was
    received.  Returns one row per quote whose answer is missing or later than the
    timeout, with the answer's time (null when none has arrived) and ``late_answer``.
    Runs until every available row of both queues is processed; called again with the
    same ``out`` and ``checkpoint`` it resumes.  Rows may arrive in any order and any time late.
    """
    run = StreamRun(spark, "unanswered_quote_stream", out, checkpoint)
    timeout_us = int(timeout_seconds * 1_000_000)
    events = _events(spark, root, landing_messages, landing_decisions, files_per_batch)
    events = events.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(ID_BUCKETS)))
    flags = events.groupBy("bucket").applyInPandasWithState(
        _answers_within(timeout_us), _FLAG_ROW, _WAITING, "append", GroupStateTimeout.NoTimeout)
    query = (flags.writeStream.foreachBatch(batch_writer(run.out, {"flags": lambda b: b}))
             .option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    decisions = (spark.read.schema(QUEUE_SCHEMAS["decision"]).parquet(landing_decisions)
                 if landing_decisions is not None else Tables(spark, root).decision)
    waited = _wall_micros("answered_at") - _wall_micros("received_at")
    return (with_answer_times(flagged_quotes(spark, run.out), decisions)
            .where(F.col("answered_at").isNull() | (waited > timeout_us)).select(*UNANSWERED_COLUMNS))

"""Streaming jobs against their batch counterparts.

The queue tables are cut into several files that land in a folder in two
steps; the job runs once on the first files, stops, and is started again on
the same output and checkpoint after the rest has landed.  The final rows must
equal the batch job's rows: nothing lost, nothing twice.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hopcart.plans import settling
from hopcart.schemas import FULFILLED, INSUFFICIENT
from hopcart.session import OwnTable
from hopcart.sources.messages import valid_messages
from hopcart.sources.tables import Tables
from hopcart.streaming import settling as settle_streams
from tests.oracle import spark_rows


def _split(spark, df, order_cols, parts: int, folder: str) -> list[str]:
    """Writes ``df`` as ``parts`` Parquet files in ``order_cols`` order; returns their paths."""
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(*order_cols)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i:03d}")
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")))
    return paths


def _land(paths: list[str], landing: str) -> None:
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(landing, os.path.basename(os.path.dirname(p)) + ".parquet"))


@pytest.fixture(scope="module")
def scratch():
    return tempfile.mkdtemp(prefix="hopcart-streams-")


def _same(a, b, cols):
    assert sorted(spark_rows(a, cols), key=repr) == sorted(spark_rows(b, cols), key=repr)


def _decision_files(spark, root, scratch, name):
    t = Tables(spark, root)
    return _split(spark, t.decision, ["decided_at", "seq"], 4, os.path.join(scratch, name))


def test_settle_stream_equals_batch_across_restart(spark, sf001, scratch):
    files = _decision_files(spark, sf001, scratch, "dec")
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("dec-landing", "dec-out", "dec-ckpt"))
    _land(files[:1], landing)
    settle_streams.settle_stream(spark, sf001, out=out, checkpoint=ckpt, landing=landing, files_per_batch=1)
    _land(files[1:], landing)
    final = settle_streams.settle_stream(spark, sf001, out=out, checkpoint=ckpt, landing=landing, files_per_batch=1)
    batch = settling.settle_orders(spark, sf001)
    cols = ["seq", "order_id", "id_product", "id_store", "quantity", "state", "outcome", "remaining"]
    assert final.count() == batch.count()
    _same(final, batch, cols)


def test_stockout_alerts_and_live_stock_follow_settlement(spark, sf001, scratch):
    files = _decision_files(spark, sf001, scratch, "dec2")
    landing = os.path.join(scratch, "dec2-landing")
    _land(files[:2], landing)
    a_out, a_ck = os.path.join(scratch, "alert-out"), os.path.join(scratch, "alert-ck")
    l_out, l_ck = os.path.join(scratch, "live-out"), os.path.join(scratch, "live-ck")
    settle_streams.stockout_alert_stream(spark, sf001, out=a_out, checkpoint=a_ck, landing=landing, files_per_batch=1)
    settle_streams.live_stock_stream(spark, sf001, out=l_out, checkpoint=l_ck, landing=landing, files_per_batch=1)
    # as after a stop between the two renames that switch the table
    os.rename(os.path.join(l_out, "stock.parquet"), os.path.join(l_out, "stock.parquet-before-stop"))
    _land(files[2:], landing)
    alerts = settle_streams.stockout_alert_stream(spark, sf001, out=a_out, checkpoint=a_ck, landing=landing,
                                                  files_per_batch=1)
    live = settle_streams.live_stock_stream(spark, sf001, out=l_out, checkpoint=l_ck, landing=landing,
                                            files_per_batch=1)
    firsts = settling.stockout_times(spark, sf001).select(
        "id_product", "id_store", F.col("first_seq").alias("seq"), F.col("first_decided_at").alias("decided_at"),
        "remaining")
    _same(alerts, firsts, ["id_product", "id_store", "seq", "decided_at", "remaining"])
    closing = settling.closing_stock(spark, sf001)
    _same(live, closing, ["id_product", "id_store", "quantity"])
    _same(spark.read.parquet(os.path.join(l_out, "stock.parquet")), closing, ["id_product", "id_store", "quantity"])
    settled = settling.settle_orders(spark, sf001).where(F.col("outcome").isin(FULFILLED, INSUFFICIENT))
    touched = live.where(F.col("last_seq").isNotNull()).count()
    assert touched == settled.select("id_product", "id_store").distinct().count()


def test_own_table_keeps_what_it_found_and_one_version_back(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "t"))
    own = OwnTable(str(tmp_path / "t"))
    for rows in (2, 3, 4, 5):
        own.replace(spark.range(rows))
    assert spark.read.parquet(own.path).count() == 5
    assert sorted(spark.read.parquet(str(p)).count() for p in tmp_path.glob("t-before-*")) == [1, 4]


def test_windowed_counts_match_batch_across_restart(spark, odd, scratch):
    from hopcart.streaming import monitoring

    t = Tables(spark, odd)
    files = _split(spark, t.order_message, ["seq"], 3, os.path.join(scratch, "win"))
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("win-landing", "win-out", "win-ckpt"))
    _land(files[:2], landing)
    monitoring.windowed_store_orders_stream(spark, odd, out=out, checkpoint=ckpt, landing=landing, files_per_batch=1)
    _land(files[2:], landing)
    got = monitoring.windowed_store_orders_stream(spark, odd, out=out, checkpoint=ckpt, landing=landing,
                                                  files_per_batch=1)
    v = valid_messages(t.order_message).where(
        F.expr("timestampdiff(MICROSECOND, date, received_at)") <= 2 * 3600 * 1_000_000)
    expected = v.groupBy("id_store", F.window("date", "10 minutes").start.cast("timestamp_ntz").alias("window_start")) \
        .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("id").alias("orders"),
             F.sum("quantity").alias("units"))
    _same(got, expected, ["id_store", "window_start", "messages", "orders", "units"])
    finals = spark.read.parquet(os.path.join(out, "windows")).where("final")
    assert finals.groupBy("id_store", "window_start").count().where("count > 1").count() == 0


def test_unanswered_quotes_match_sql_across_restart(spark, sf001, scratch):
    from hopcart.streaming import answers
    from tests.oracle import assert_same

    t = Tables(spark, sf001)
    om = _split(spark, t.order_message, ["received_at", "seq"], 4, os.path.join(scratch, "uq-om"))
    dec = _split(spark, t.decision, ["decided_at", "seq"], 4, os.path.join(scratch, "uq-dec"))
    lm, ld, out, ckpt = (os.path.join(scratch, x) for x in ("uq-om-landing", "uq-dec-landing", "uq-out", "uq-ckpt"))
    _land(om[:2], lm)
    _land(dec[:1], ld)
    first = answers.unanswered_quote_stream(spark, sf001, out=out, checkpoint=ckpt, landing_messages=lm,
                                            landing_decisions=ld, files_per_batch=1)
    assert first.count() > 0
    _land(om[2:], lm)
    _land(dec[1:], ld)
    final = answers.unanswered_quote_stream(spark, sf001, out=out, checkpoint=ckpt, landing_messages=lm,
                                            landing_decisions=ld, files_per_batch=1)
    assert_same(final.select(*answers.UNANSWERED_COLUMNS), sf001, answers.UNANSWERED_QUOTES_SQL, ["seq"])
    flags = spark.read.parquet(os.path.join(out, "flags"))
    assert flags.groupBy("seq", "batch").count().where("count > 1").count() == 0


@pytest.mark.parametrize("bucket_seconds", [1, 60, 3600, 10 ** 9])
def test_answer_times_match_brute_force_for_any_bucket(spark, odd, bucket_seconds):
    from hopcart.streaming import answers

    t = Tables(spark, odd)
    flagged = valid_messages(t.order_message).select("seq", "id", "received_at")
    got = answers.with_answer_times(flagged, t.decision, bucket_seconds)
    d = t.decision.select(F.col("order_id").alias("id"), "decided_at")
    pairs = flagged.join(d, "id", "left").where(
        F.col("decided_at").isNull() | (F.col("decided_at") >= F.col("received_at")))
    firsts = pairs.groupBy("seq").agg(F.min("decided_at").alias("answered_at"))
    expected = flagged.join(firsts, "seq", "left").withColumn("late_answer", F.col("answered_at").isNotNull())
    assert got.count() == flagged.count()
    _same(got, expected, ["seq", "id", "received_at", "answered_at", "late_answer"])

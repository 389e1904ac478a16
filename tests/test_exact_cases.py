"""Hand-worked cases: arrivals out of order, strict bodies, clock times and stored stock.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from hopcart.plans import settling
from hopcart.schemas import TABLE_SCHEMAS
from hopcart.session import replace_table
from hopcart.sources.messages import decode_orders
from hopcart.streaming.monitoring import windowed_store_orders_stream

GAP = dt.datetime(2026, 3, 8, 2, 30)  # a clock time that New York skips


def body(order: str, date: str, quantity: int = 2) -> str:
    return json.dumps({"id": order, "date": date, "id_user": "u", "id_store": "s", "id_product": "p",
                       "quantity": quantity, "state": "Criado", "price": ""})


@pytest.fixture
def market(spark, tmp_path):
    """A folder of tables with one link, one customer, one store and one product, and a way to add messages."""
    rows = {
        "neighborhood": [("a", "A"), ("b", "B")], "neighbors": [("a", "b", 1)],
        "users": [("u", "U", None, None, "a")], "store": [("s", None, "S", "b", 1.5)],
        "product": [("p", "P", 10.0, 2.0)], "stock": [("p", "s", 5), ("other", "s", 7)],
        "decision": [(1, "o1", "Aprovado", dt.datetime(2026, 3, 8, 5))],
        "order_message": [(1, dt.datetime(2026, 3, 8, 2, 31), body("o1", "2026-03-08 02:30:00")),
                          (2, dt.datetime(2026, 3, 8, 2, 32), "ping")],
    }
    root = str(tmp_path / "tables")
    for name, values in rows.items():
        spark.createDataFrame(values, TABLE_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def deliver(spark, landing: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, TABLE_SCHEMAS["order_message"]).coalesce(1).write.mode("append").parquet(landing)


def test_bodies_with_anything_after_the_object_are_corrupt(spark):
    good = body("o", "2026-03-08 02:30:00")
    bad = [f"{good} garbage", f"{good} {good}", f"{good}, {good}", f"{good}, 0", f"{good}], [{good}", "", "ping", "[]", None,
           good.replace("02:30:00", "02:30:00\\n"), good.replace('"quantity": 2', '"quantity": "2\\n"')]
    found = decode_orders(spark.createDataFrame([(b,) for b in [good, f" {good}\n", *bad]], "body string")).collect()
    assert [r["id"] for r in found] == ["o", "o"] + [None] * len(bad)


def test_closing_stock_merges_into_the_stored_table(spark, market, tmp_path):
    out = str(tmp_path / "out")
    spark.createDataFrame([("x", "y", 1), ("p", "s", 99)], TABLE_SCHEMAS["stock"]).write.parquet(f"{out}/stock.parquet")
    for _ in range(2):
        assert settling.closing_stock(spark, market, out=out).count() == 2
        stored = {tuple(r) for r in spark.read.parquet(f"{out}/stock.parquet").collect()}
        assert stored == {("x", "y", 1), ("p", "s", 3), ("other", "s", 7)}
    with pytest.raises(ValueError, match="opening stock"):
        settling.closing_stock(spark, market, out=market)
    assert {tuple(r) for r in spark.read.parquet(f"{market}/stock.parquet").collect()} == {("p", "s", 5), ("other", "s", 7)}


def test_a_run_that_stops_early_leaves_the_stored_table(spark, tmp_path):
    path = str(tmp_path / "stock.parquet")
    stock = spark.createDataFrame([("p", "s", 5)], TABLE_SCHEMAS["stock"])
    replace_table(stock, path)
    broken = spark.read.parquet(path).select("id_product", "id_store", F.raise_error(F.lit("stopped")).alias("quantity"))
    with pytest.raises(Exception, match="stopped"):
        replace_table(broken, path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [("p", "s", 5)]
    replace_table(spark.read.parquet(path).withColumn("quantity", F.lit(4)), path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [("p", "s", 4)]


@pytest.mark.parametrize("price, expected", [
    ('""', None), ("null", None), ('" "', None), ("2", 2.0), ("2.5", 2.5), ("1e3", 1000.0), ('"2.5"', 2.5), ("true", None), ('{"id": 1}', None)])
def test_fields_of_every_type_are_told_apart(spark, price, expected):
    start = '{"state": "s", "id": "o", "date": "2026-03-08 02:30:00", "id_user": "u", "id_store": "t", "id_product": "p", '
    bodies = [start + f'"quantity": {q}, "price": {price}{more}}}' for q in ("3", '"3"') for more in ("", ', "note": {"id": 1}')]
    wrong = [bodies[0].replace('"u"', other) for other in ("7", "null", "{}", "true")]
    found = decode_orders(spark.createDataFrame([(b,) for b in bodies + wrong], "body string")).collect()
    assert {(r["id_user"], r["quantity"], r["price"], r["corrupt"]) for r in found} == {
        ("u", 3, expected, None), *((None, None, None, b) for b in wrong)}

"""Planning reports on a small market worked out by hand.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from hopcart.plans import planning
from hopcart.schemas import TABLE_SCHEMAS


def message(seq: int, order: str, user: str, day: int, quantity: int) -> tuple:
    return (seq, dt.datetime(2026, 3, day, 10), json.dumps({
        "id": order, "date": f"2026-03-{day:02} 09:00:00", "id_user": user, "id_store": "s", "id_product": "p",
        "quantity": quantity, "state": "Criado", "price": ""}))


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    """Neighborhoods a-b-c-d in a row with the store in a, and e without links."""
    rows = {
        "neighborhood": [(n, n) for n in "abcde"], "neighbors": [("a", "b", 1), ("c", "b", 1), ("c", "d", 1)],
        "users": [(f"u{i}", "U", None, None, n) for i, n in enumerate("abccde")] + [("u9", "U", None, None, "zz")],
        "store": [("s", None, "S", "a", 1.0)], "product": [("p", "P", 10.0, 2.0)],
        "stock": [("p", "s", 10), ("idle", "s", 7), ("gone", "s", 0)],
        # Monday 2 March, Sunday 8 March, Monday 9 March; the last one is redelivered
        "order_message": [message(1, "o1", "u0", 2, 4), message(2, "o2", "u1", 8, 3), message(3, "o3", "u0", 9, 5),
                          message(4, "o4", "u2", 16, 1), message(5, "o4", "u2", 16, 1)],
        "decision": [(i, f"o{i}", "Aprovado", dt.datetime(2026, 3, d, 12)) for i, d in ((1, 2), (2, 2), (3, 9), (4, 9))],
    }
    root = str(tmp_path_factory.mktemp("market"))
    for name, values in rows.items():
        spark.createDataFrame(values, TABLE_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def found(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_reorder_points(spark, market):
    # 8 of 10 units went in 8 days, so the last 2 go in 2 days
    assert found(planning.reorder_points(spark, market)) == [
        ("gone", "s", 0, 0, 0, dt.date(2026, 3, 9)), ("idle", "s", 7, 0, None, None),
        ("p", "s", 2, 8, 2, dt.date(2026, 3, 11))]


def test_daily_stock_update(spark, market):
    assert found(planning.daily_stock_update(spark, market)) == [
        (dt.date(2026, 3, 2), "p", "s", 10, 2, 2, 0, 3), (dt.date(2026, 3, 9), "p", "s", 3, 2, 1, 1, 2)]


def test_daily_stock_update_touches_only_its_pairs(spark, market, tmp_path):
    out = str(tmp_path / "out")
    spark.createDataFrame([("x", "y", 1), ("p", "s", 99)], TABLE_SCHEMAS["stock"]).write.parquet(f"{out}/stock.parquet")
    for _ in range(2):
        assert planning.daily_stock_update(spark, market, out=out).count() == 2
        assert found(spark.read.parquet(f"{out}/stock.parquet")) == [("p", "s", 2), ("x", "y", 1)]
    with pytest.raises(ValueError):
        planning.daily_stock_update(spark, market, out=market)


def test_store_coverage_gaps(spark, market):
    assert found(planning.store_coverage_gaps(spark, market)) == [("c", 2, 2, 3), ("d", 1, 3, 3), ("e", 1, None, 1)]
    assert found(planning.store_coverage_gaps(spark, market, max_hops=2)) == [("d", 1, 3, 1), ("e", 1, None, 1)]


def test_customer_retention(spark, market):
    monday = [dt.date(2026, 3, d) for d in (2, 16)]
    assert found(planning.customer_retention(spark, market)) == [
        (monday[0], 0, 2, 2), (monday[0], 1, 2, 1), (monday[1], 0, 1, 1)]

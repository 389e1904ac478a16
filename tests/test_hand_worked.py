"""Hand-worked quoting cases on a five-neighborhood graph built by the test.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import tempfile

import pytest

from hopcart.plans import audits, graphs, intake, quoting, settling
from hopcart.schemas import ENTITY_SCHEMAS, TABLE_SCHEMAS
from hopcart.sources.messages import decode_orders, encode_orders


def _body(oid, user, store, qty, **extra):
    body = {"id": oid, "date": "2026-03-02 10:00:00", "id_user": user, "id_store": store,
            "id_product": "2000001", "quantity": qty, "state": "Criado", "price": ""}
    body.update(extra)
    return json.dumps(body)


@pytest.fixture(scope="module")
def hand_tables(spark):
    root = tempfile.mkdtemp(prefix="hopcart-hand-")
    at = dt.datetime(2026, 3, 2, 10, 0, 5)
    tables = {
        "neighborhood": [("001", "A"), ("002", "B"), ("003", "C"), ("004", "D"), ("005", "E")],
        # weights are ignored by hop counts: a weighted path 001-002-003 would beat 001-003
        "neighbors": [("001", "002", 1), ("002", "003", 1), ("001", "003", 10), ("003", "004", 2)],
        "users": [("10001", "Ana", "Lima", dt.date(1990, 1, 1), "001"),
                  ("10002", "Bia", "Reis", dt.date(1991, 1, 1), "004"),
                  ("10003", "Caio", "Sá", dt.date(1992, 1, 1), "005"),
                  ("10004", "Duda", "Paz", dt.date(1993, 1, 1), "003")],
        "store": [("010", "00000000000010", "Loja 10", "003", 1.5),
                  ("011", "00000000000011", "Loja 11", "001", 0.5)],
        "product": [("2000001", "Arroz", 100.0, 2.0)],
        "stock": [("2000001", "010", 10)],
        "order_message": [
            (1, at, _body("q1", "10001", "010", 3)),
            (2, at, _body("q2", "10002", "011", "2")),
            (3, at, _body("q3", "10004", "010", 1)),
            (4, at, _body("q4", "10003", "010", 1)),
            (5, at, _body("q5", "10003", "010", 0)),
            (6, at, _body("q6", "19999", "010", 1)),
            (6, at, _body("q6", "19999", "010", 1)),          # the same queue row twice
            (7, at, _body("q7", "10001", "010", 2.5)),        # fractional quantity: corrupt
            (8, at, '{"id": "q8", "date": "2026-03-02 10:0'),  # cut off: corrupt
            (9, at, _body("q9", "10001", "010", 1, date="02/03/2026 10:00")),  # other date format
            (10, at, _body("q1", "10001", "010", 3)),         # redelivery under a new seq
        ],
        "decision": [
            (1, "q1", "Aprovado", at), (2, "q1", "Reprovado", at + dt.timedelta(seconds=9)),  # the first answer counts
            (4, "q2", "Aprovado", at + dt.timedelta(seconds=5)), (3, "q2", "Reprovado", at + dt.timedelta(seconds=5)),
            (5, "q3", "aprovado", at), (6, "unknown", "Aprovado", at),
        ],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_quotes(spark, hand_tables):
    got = {r.seq: r for r in quoting.quote_orders(spark, hand_tables).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 10}
    assert (got[1].hops, got[1].price) == (1.0, 309.0)
    assert (got[2].hops, got[2].price) == (2.0, 204.0)      # links used in reverse; quoted quantity
    assert (got[3].hops, got[3].price) == (0.0, 100.0)      # same neighborhood: free delivery
    assert got[4].hops == math.inf and got[4].price == math.inf
    assert math.isnan(got[5].price)                          # zero times infinity
    assert got[10].price == 309.0 and got[10].id == "q1"     # a redelivery is quoted again
    assert all(r.state == "Pendente" for r in got.values())


def test_enriched_orders(spark, hand_tables):
    found = {tuple(r) for r in quoting.enrich_orders(spark, hand_tables).collect()}
    goods = ("2000001", 100.0, 2.0)

    def row(seq, order, user, store, quantity, home, shop, fee):
        return seq, order, user, store, goods[0], quantity, home, shop, *goods[1:], fee

    assert found == {
        row(1, "q1", "10001", "010", 3, "001", "003", 1.5), row(2, "q2", "10002", "011", 2, "004", "001", 0.5),
        row(3, "q3", "10004", "010", 1, "003", "003", 1.5), row(4, "q4", "10003", "010", 1, "005", "003", 1.5),
        row(5, "q5", "10003", "010", 0, "005", "003", 1.5), row(10, "q1", "10001", "010", 3, "001", "003", 1.5)}


def test_first_answers_move_quotes(spark, hand_tables):
    found = {r["seq"]: (r["id"], r["state"], r["decided_at"]) for r in settling.apply_decisions(spark, hand_tables).collect()}
    at = dt.datetime(2026, 3, 2, 10, 0, 5)
    assert found == {
        1: ("q1", "Aprovado", at), 10: ("q1", "Aprovado", at),
        2: ("q2", "Reprovado", at + dt.timedelta(seconds=5)),  # both at once: the smaller seq is first
        3: ("q3", "Pendente", at),  # another spelling is no answer
        4: ("q4", "Pendente", None), 5: ("q5", "Pendente", None)}


def test_entity_tables_are_stored_as_read(spark, hand_tables):
    out = tempfile.mkdtemp(prefix="hopcart-hand-tables-")
    for _ in range(2):
        report = {r["entity"]: tuple(r)[1:] for r in audits.load_entity_tables(spark, hand_tables, out).collect()}
    assert report["users"] == (4, 4, 0) and report["stock"] == (1, 1, 0)
    for name in ENTITY_SCHEMAS:
        stored, raw = (spark.read.parquet(f"{folder}/{name}.parquet") for folder in (out, hand_tables))
        assert stored.schema == ENTITY_SCHEMAS[name]
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, raw.collect()))


def test_unresolved_and_quarantine(spark, hand_tables):
    unresolved = {r.seq: r.reason for r in quoting.unresolved_orders(spark, hand_tables).collect()}
    assert unresolved == {6: "user"}
    decoded = {r.seq: r for r in intake.decode_order_messages(spark, hand_tables).collect()}
    assert len(decoded) == 10
    assert {s for s, r in decoded.items() if r.corrupt is not None} == {7, 8, 9}
    assert decoded[2].quantity == 2 and decoded[1].price is None


def test_written_outputs(spark, hand_tables):
    out = tempfile.mkdtemp(prefix="hopcart-hand-out-")
    quoting.quote_orders(spark, hand_tables, out=out)
    assert spark.read.parquet(f"{out}/quarantine").count() == 3
    assert [r.reason for r in spark.read.parquet(f"{out}/unresolved").collect()] == ["user"]
    assert spark.read.parquet(f"{out}/quotes").count() == 6


def test_encoded_messages_decode_back(spark, hand_tables):
    msgs = quoting.encode_quoted_orders(spark, hand_tables)
    back = {r.seq: r for r in decode_orders(msgs, body="message").collect()}
    quotes = {r.seq: r for r in quoting.quote_orders(spark, hand_tables).collect()}
    for seq, q in quotes.items():
        b = back[seq]
        assert b.corrupt is None and b.id == q.id and b.quantity == q.quantity and b.state == "Pendente"
        assert (math.isnan(b.price) and math.isnan(q.price)) or b.price == q.price
        parsed = json.loads(b.message)
        assert set(parsed) == {"id", "date", "id_user", "id_store", "id_product", "quantity", "state", "price"}
    assert json.loads(back[4].message)["price"] == "Infinity"
    assert json.loads(back[5].message)["price"] == "NaN"


def test_graph_shapes(spark, hand_tables):
    adj = {r.id: r.adjacent for r in graphs.delivery_graph(spark, hand_tables).collect()}
    assert adj == {"001": ["002", "003"], "002": ["001", "003"], "003": ["001", "002", "004"], "004": ["003"],
                   "005": []}
    maps = {r.id: r.distances for r in graphs.landmark_distance_map(spark, hand_tables).collect()}
    assert maps["005"] == {} and maps["004"] == {"003": 1, "001": 2}
    edges = graphs.undirected_edges(spark, hand_tables)
    assert edges.count() == 8

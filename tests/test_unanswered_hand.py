"""Hand-worked cases of the unanswered-quote stream at the edges of the timeout.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from hopcart.schemas import TABLE_SCHEMAS
from hopcart.streaming import answers
from tests.test_hand_worked import _body

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def _at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(folder)


def _entities(spark, root):
    entities = {
        "neighborhood": [("001", "A"), ("003", "C")],
        "neighbors": [("001", "003", 1)],
        "users": [("10001", "Ana", "Lima", dt.date(1990, 1, 1), "001")],
        "store": [("010", "00000000000010", "Loja 10", "003", 1.5)],
        "product": [("2000001", "Arroz", 100.0, 2.0)],
        "stock": [("2000001", "010", 10)],
    }
    for name, rows in entities.items():
        _write(spark, os.path.join(root, f"{name}.parquet"), name, rows)


def _land(spark, root, landing, name, rows, part=0):
    """Writes ``rows`` as one Parquet file and links it into the ``landing`` folder."""
    staged = os.path.join(root, f"staged-{name}-{part}")
    _write(spark, staged, name, rows)
    file = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.makedirs(landing, exist_ok=True)
    os.link(os.path.join(staged, file), os.path.join(landing, f"{name}-{part}.parquet"))


def test_unanswered_edges_across_a_restart(spark):
    root = tempfile.mkdtemp(prefix="hopcart-unanswered-")
    _entities(spark, root)
    messages = [
        (1, _at(0), _body("a1", "10001", "010", 1)),     # answered at the same instant
        (2, _at(0), _body("a2", "10001", "010", 1)),     # answered exactly at the timeout
        (3, _at(0), _body("a3", "10001", "010", 1)),     # answered a microsecond too late
        (4, _at(0), _body("a4", "10001", "010", 1)),     # never answered
        (5, _at(30), _body("a5", "10001", "010", 1)),    # a decision before the quote does not count
        (6, _at(0), _body("a6", "10001", "010", 1)),     # first delivery: answered late
        (7, _at(600), _body("a6", "10001", "010", 1)),   # redelivery: answered in time
        (8, _at(0), _body("a7", "19999", "010", 1)),     # unknown user: not a quote
        (8, _at(0), _body("a7", "19999", "010", 1)),     # the same queue row twice
    ]
    decisions = [
        (101, "a1", "Aprovado", _at(0)),
        (102, "a2", "Aprovado", _at(60)),
        (103, "a3", "Reprovado", _at(60.000001)),
        (104, "a5", "Aprovado", _at(10)),
        (105, "a5", "Aprovado", _at(300)),
        (106, "a6", "Aprovado", _at(630)),
    ]
    lm, ld = os.path.join(root, "om-landing"), os.path.join(root, "dec-landing")
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    _land(spark, root, lm, "order_message", messages)
    os.makedirs(ld)
    first = answers.unanswered_quote_stream(spark, root, out=out, checkpoint=ckpt, landing_messages=lm,
                                            landing_decisions=ld)
    # nothing answered yet: every quote is flagged for now
    assert sorted(r.seq for r in first.collect()) == [1, 2, 3, 4, 5, 6, 7]
    _land(spark, root, ld, "decision", decisions)
    final = answers.unanswered_quote_stream(spark, root, out=out, checkpoint=ckpt, landing_messages=lm,
                                            landing_decisions=ld)
    got = {r.seq: (r.id, r.received_at, r.answered_at, r.late_answer) for r in final.collect()}
    assert got == {
        3: ("a3", _at(0), _at(60.000001), True),
        4: ("a4", _at(0), None, False),
        5: ("a5", _at(30), _at(300), True),
        6: ("a6", _at(0), _at(630), True),
    }


def test_quotes_and_answers_that_come_hours_late(spark):
    root = tempfile.mkdtemp(prefix="hopcart-unanswered-")
    _entities(spark, root)
    lm, ld = os.path.join(root, "om-landing"), os.path.join(root, "dec-landing")

    def flagged(part, messages, decisions):
        if messages:
            _land(spark, root, lm, "order_message", messages, part)
        _land(spark, root, ld, "decision", decisions, part)
        rows = answers.unanswered_quote_stream(
            spark, root, out=os.path.join(root, "out"), checkpoint=os.path.join(root, "ckpt"),
            landing_messages=lm, landing_decisions=ld).collect()
        return sorted((r.seq, r.answered_at, r.late_answer) for r in rows)

    day = 86400
    assert flagged(1, [(9, _at(day), _body("b9", "10001", "010", 1))], [(109, "b9", "Aprovado", _at(day + 30))]) == []
    older = [(n, _at(0), _body(f"b{n}", "10001", "010", 1)) for n in (1, 2, 3)]
    assert flagged(2, older, [(102, "b2", "Aprovado", _at(30)), (103, "b3", "Aprovado", _at(300))]) == [
        (1, None, False), (3, _at(300), True)]
    # an answer in time that is delivered last of all
    assert flagged(3, older[:1], [(101, "b1", "Reprovado", _at(20))]) == [(3, _at(300), True)]

"""Ranked search against a plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from hopcart.llm import ranked_search
from hopcart.llm.ranked_search import rank_documents, read_until_resolved


def terms(text: str | None) -> list[str]:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def ranking(documents: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    counted = [(i, Counter(terms(t)), len(terms(t))) for i, t in documents if terms(t)]
    total, length = len(counted), sum(n for _, _, n in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    rows = set()
    for item, text in items:
        scores = []
        for doc, c, n in counted:
            m = 75 + 25 * n * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return rows


def made_up_texts(seed: int, rows: int) -> list[str]:
    rng = random.Random(seed)
    words = [f"W{n}" if n % 3 else f"é{n}" for n in range(60)]
    marks = [" ", ", ", "\x01", "\x7f", "-", "\n"]
    return ["".join(rng.choice(words[: rng.randrange(1, 60)]) + rng.choice(marks) for _ in range(rng.randrange(30)))
            for _ in range(rows)]


@pytest.mark.parametrize("segment, block", [(2_000_000, 8_000_000), (300, 500)])
def test_ranking_equals_brute_force(spark, monkeypatch, segment, block):
    monkeypatch.setattr(ranked_search, "BLOCK_CHARACTERS", block)
    monkeypatch.setattr(ranked_search, "SEGMENT_POSTINGS", segment)
    texts = made_up_texts(1, 400)
    documents = list(enumerate([*texts, *texts[:40], None, "", "?!"]))
    items = list(enumerate([*made_up_texts(2, 25), "", None, "nowhere"]))
    found = rank_documents(spark.createDataFrame(documents, "doc_id bigint, text string").repartition(4),
                           spark.createDataFrame(items, "item_id bigint, text string"), k=7)
    assert {tuple(r) for r in found.collect()} == ranking(documents, items, 7)


def test_reading_stops_early_and_keeps_ties(monkeypatch):
    monkeypatch.setattr(ranked_search, "FIRST_DEPTH", 2)
    rng = np.random.default_rng(3)
    for _ in range(50):
        impacts = rng.integers(0, 6, (4, 300))
        lists = []
        for row in impacts:
            order = np.argsort(-row, kind="stable")
            order = order[row[order] > 0]
            lists.append((order, row[order]))
        found, scores = read_until_resolved(lists, 300, 10)
        total = impacts.sum(0)
        tenth = np.sort(total)[-10]
        assert set(np.flatnonzero(total >= tenth)) <= set(found)
        assert (scores[scores >= tenth] == total[found][scores >= tenth]).all()


def test_odd_rows(spark):
    documents = spark.createDataFrame(
        [(1, "alpha beta", 5), (1, "alpha beta", 5), (None, "alpha", 1), (2, None, 1), (3, "x " * 300_000 + "alpha", 9)],
        "doc_id bigint, text string, score int")
    items = spark.createDataFrame([(7, "alpha", "a"), (7, "alpha", "a"), (7, "beta", "b"), (8, None, None)],
                                  "item_id bigint, text string, rank string")
    rows = rank_documents(documents, items).collect()
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in sorted(rows, key=lambda r: r["rank"])] == [
        (7, 1, 1), (7, 2, 1), (7, 3, 3)]
    assert rank_documents(documents.limit(0), items).count() == 0
    assert rank_documents(documents, items.limit(0)).count() == 0

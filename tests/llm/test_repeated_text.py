"""Removal of repeated text against a search for every string."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hopcart.llm import repeated_text
from hopcart.llm.repeated_text import later_copies, prefix_borders, remove_repeated_text, sort_suffixes


def expected(documents: list[tuple[int, str | None]], length: int) -> dict[int, tuple[bytes, list[tuple[int, int]]]]:
    seen, out = set(), {}
    for doc, text in sorted(documents):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if data[i: i + length] in seen:
                gone[i: i + length] = [True] * length
            seen.add(data[i: i + length])
        edges = [i for i in range(len(data) + 1) if (i > 0 and gone[i - 1]) != (i < len(data) and gone[i])]
        out[doc] = bytes(b for b, g in zip(data, gone, strict=True) if not g), list(zip(edges[::2], edges[1::2], strict=True))
    return out


def made_up_corpus(seed: int) -> list[tuple[int, str | None]]:
    """Random texts with copies, moved passages, a line that most share, and runs of one letter."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 9))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choice(words) for _ in range(n))

    line, passages, rows = prose(14), [prose(60) for _ in range(4)], []
    for _ in range(120):
        text = prose(rng.randrange(80))
        if rng.random() < 0.5:
            text += rng.choice(passages)[rng.randrange(100):] + prose(5)
        if rng.random() < 0.6:
            text += "\n" + line + "\n" + prose(10)
        rows.append(text)
    rows += [*rows[:15], "a" * 700, "b" + "a" * 300, "x" * 99, "", None]
    rng.shuffle(rows)
    return list(enumerate(rows, -20))


@pytest.mark.parametrize("hot, share", [(50_000, 3_000_000), (8, 3_000)])
def test_removal_equals_brute_force(spark, monkeypatch, hot, share):
    monkeypatch.setattr(repeated_text, "HOT_SEGMENTS", hot)
    monkeypatch.setattr(repeated_text, "SHARE_BYTES", share)
    rows = made_up_corpus(5)
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(6)
    found = {r["doc_id"]: (bytes(r["kept"]), [tuple(s) for s in r["removed"]])
             for r in remove_repeated_text(documents).collect()}
    assert found == expected(rows, 100)


def test_borders_equal_common_prefixes():
    rng = np.random.default_rng(2)
    for length in (1, 3, 9, 20):
        text = np.r_[rng.integers(97, 100, 400), np.tile(rng.integers(97, 100, 40), 4), 255].astype(np.uint8)
        order = sort_suffixes(text, length)
        data = text.tobytes() * 2
        starts = [data[i: i + length] for i in order]
        assert starts == sorted(starts)
        assert prefix_borders(text, order, length).tolist() == [True] + [a != b for a, b in zip(starts, starts[1:])]


def test_first_place_counts():
    found = later_copies([b"abcdefgh", b"xabcdefy"], np.array([1 << 32, 0]), 5)
    assert found.tolist() == [[0, 0, 2]]


def test_odd_rows(spark):
    text = " ".join(map(str, range(60)))
    schema = "doc_id bigint, text string, copy string, start int"
    documents = spark.createDataFrame(
        [(1, text, "a", 1), (1, text, "a", 1), (1, None, "b", 2), (None, text, None, 3), (9, "é" * 200_000, "c", 4)], schema)
    found = remove_repeated_text(documents).collect()
    assert sorted((r["doc_id"] or 0, r["n_bytes"], len(r["kept"])) for r in found) == [
        (0, 169, 169), (1, 0, 0), (1, 169, 0), (1, 169, 0), (9, 400_000, 2)]
    assert remove_repeated_text(documents.limit(0)).count() == 0

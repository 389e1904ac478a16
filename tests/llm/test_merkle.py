"""The manifest against a tree built in one piece."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from hopcart.llm.merkle import verify_rows

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, digest string, path int"


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def proofs(leaves: list[str]) -> tuple[str, list[list[list[str]]]]:
    """The root and, per leaf, its siblings left and right on every level."""
    places, steps, level = list(range(len(leaves))), [[] for _ in leaves], leaves
    while len(level) > 1:
        for i, place in enumerate(places):
            first = place - place % 3
            steps[i].append([level[first:place], level[place + 1: first + 3]])
            places[i] = place // 3
        level = [h("".join(level[i: i + 3])) for i in range(0, len(level), 3)]
    return level[0], steps


def manifest(rows: list[tuple], received) -> set[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources}
    built = {s: proofs([leaf(r) for r in trees[s]]) for s in sources}
    root, upper = proofs([built[s][0] for s in sources])
    out = set()
    for s, above in zip(sources, upper, strict=True):
        for row, steps in zip(trees[s], built[s][1], strict=True):
            node = leaf(received(row))
            for left, right in steps + above:
                node = h("".join(left) + node + "".join(right))
            proof = h("".join("".join(left + right) for left, right in steps + above))
            out.add((row[0], leaf(row), built[s][0], root, proof, node, node == root))
    return out


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_a_tree_in_one_piece(spark, levels):
    rows = [(i, f"s{i % 3 * i % 5}", "en", i, f"line {i}\nend" if i % 4 else f"line {i}", None, 1) for i in range(150)]
    rows += [(900 + i, "large", None, None, "é\n" * i, "x", 2) for i in range(28)]
    rows += [(7, None, "en", 1, None, None, 3), (8, "", "de", 0, "", None, 3), (None, "s1", "en", 2, "no id\n", None, 4),
             (5, "s0", "en", 5, "same id", None, 5), (1000, "alone", "fr", 70_000, "long\n" * 70_000, None, 6)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    text = F.when(F.col("doc_id") % 2 == 0, F.replace(documents["text"], F.lit("\n"), F.lit(""))).otherwise(documents["text"])

    def received(row: tuple) -> tuple:
        return (*row[:4], row[4].replace("\n", "") if row[4] and row[0] is not None and row[0] % 2 == 0 else row[4])

    found = verify_rows(documents, {"text": text}, levels).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == manifest(rows, received)


def test_untouched_rows_and_empty_table(spark):
    documents = spark.createDataFrame([(1, "a", "en", 1, "x", None, 1), (1, "a", "en", 1, "x", None, 1)], SCHEMA)
    assert [r["verified"] for r in verify_rows(documents).collect()] == [True, True]
    assert verify_rows(documents.limit(0)).count() == 0

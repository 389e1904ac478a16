"""Finds training documents that hold passages of test items, also in another order.

Documents and items are compared as sequences of words without case or punctuation.  Runs of
five words that an item and a document share are the seeds.  Each pair with a seed is tiled
greedily: the longest match not yet covered is marked, again and again, until no match of
five words is left.  Running Karp-Rabin hashes find the matches of each length, so that texts of
one word repeated take no longer than others.  An item whose words are tiled to at least the
threshold is in the document.

The items' seeds are sent to every task in blocks of bounded size, and each block is held
against all documents, so documents are never shuffled.  Items of fewer than five words
are one seed as a whole.  Null and empty texts match nothing; rows are judged one by one,
and repeated items or documents are reported once per row.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcart.llm.tables import read_table, texts
from hopcart.llm.wordhash import hash_words, shingles

SEED_WORDS = 5
COVERAGE = 0.6
BLOCK_CHARS = 16 << 20  # text of test items in a task at a time
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_FOUND = "doc_id bigint, item_id bigint, coverage double, tiles int, longest int"


@dataclass(frozen=True)
class Items:
    """Test items of one block: ids, word hashes, and their seeds in ascending order."""

    ids: list[int | None]
    words: list[np.ndarray]
    seeds: np.ndarray
    seed_items: np.ndarray


def _per_row(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, words, row of each, first word of each row and the end) per slice."""
    for first, last, words, rows in hash_words(column, lower=True, punctuation=False):
        yield first, words, rows, np.searchsorted(rows, np.arange(last - first + 1))


def index_items(ids: list[int | None], column: pa.Array) -> Items:
    words, seeds, owners = [], [], []
    for first, hashed, rows, bounds in _per_row(column):
        words += [hashed[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        found, of = shingles(hashed, rows, SEED_WORDS)
        seeds.append(found)
        owners.append(of + first)
    seeds, owners = np.concatenate(seeds or [np.zeros(0, np.uint64)]), np.concatenate(owners or [np.zeros(0, np.int64)])
    order = np.argsort(seeds, kind="stable")
    return Items(ids, words, seeds[order], owners[order])


class RunningHash:
    """Karp-Rabin hashes of the windows of a word sequence, for windows of any size."""

    def __init__(self, words: np.ndarray):
        up, down = np.full(len(words), _BASE, np.uint64), np.full(len(words), _BASE_INVERSE, np.uint64)
        up[:1] = down[:1] = 1
        self._down = np.cumprod(down, dtype=np.uint64)
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * np.cumprod(up, dtype=np.uint64), out=self._sums[1:])

    def at(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the windows of ``size`` words that begin at ``starts``."""
        return (self._sums[starts + size] - self._sums[starts]) * self._down[starts]


def _longer(seeds: np.ndarray, extra: int) -> np.ndarray:
    """Starts of the windows ``extra`` words longer than a seed: those that as many neighbouring seeds follow."""
    n = max(len(seeds) - extra, 0)
    return seeds[:n][seeds[extra:] == seeds[:n] + extra]


def tile(item: np.ndarray, document: np.ndarray, least: int = SEED_WORDS, needed: float = 0) -> list[tuple[int, int, int]]:
    """Matches (start in the item, start in the document, words), longest first, none overlapping another.

    Of equally long matches the first in the item comes first, at its first free place in the document.
    The list is empty if the seeds cover fewer than ``needed`` words of the item, as tiles can't cover more.
    """
    least = min(least, len(item))
    if not least or len(document) < least:
        return []
    ours, theirs = RunningHash(item), RunningHash(document)
    a, b = np.arange(len(item) - least + 1), np.arange(len(document) - least + 1)
    b = b[np.isin(theirs.at(b, least), ours.at(a, least))]
    a = a[np.isin(ours.at(a, least), theirs.at(b, least))]
    if not len(a) or np.minimum(np.diff(a), least).sum() + least < needed:
        return []
    tiles, in_item, in_document = [], np.zeros(len(item), bool), np.zeros(len(document), bool)
    top = len(item) - least  # most words that a match can have beyond a seed
    while top >= 0 and len(a) and len(b):
        low, high = -1, top
        while low < high:  # a match of some length holds matches of every shorter one
            extra = (low + high + 1) // 2
            size = least + extra
            if np.isin(ours.at(_longer(a, extra), size), theirs.at(_longer(b, extra), size)).any():
                low = extra
            else:
                high = extra - 1
        if low < 0:
            break
        size, starts, places = least + low, _longer(b, low), defaultdict(deque)
        for h, j in zip(theirs.at(starts, size).tolist(), starts.tolist(), strict=True):
            places[h].append(j)
        starts = _longer(a, low)
        for h, i in zip(ours.at(starts, size).tolist(), starts.tolist(), strict=True):
            free = places.get(h)
            while free and not in_item[i]:
                j = free.popleft()
                if not (in_document[j] or in_document[j + size - 1]) and np.array_equal(
                        item[i: i + size], document[j: j + size]):
                    tiles.append((i, j, size))
                    in_item[i: i + size] = in_document[j: j + size] = True
        a = a[~(in_item[a] | in_item[a + least - 1])]
        b = b[~(in_document[b] | in_document[b + least - 1])]
        top = low - 1
    return tiles


def find_items(column: pa.Array, items: Items, coverage: float = COVERAGE) -> Iterator[tuple[int, int, list]]:
    """(row, item, tiles) for every text and item that it covers far enough."""
    if not len(items.seeds):
        return
    short = min(len(w) for w in items.words if len(w)) < SEED_WORDS
    for first, words, rows, bounds in _per_row(column):
        sizes = range(1, SEED_WORDS + 1) if short else (SEED_WORDS,)
        pairs = set()
        for size in sizes:  # a text meets an item of fewer words in its own windows of that size
            seeds, of = shingles(words, rows, SEED_WORDS) if size == SEED_WORDS else shingles(
                *_windows(words, rows, size), SEED_WORDS)
            at = np.searchsorted(items.seeds, seeds)
            hit = np.flatnonzero(items.seeds[np.minimum(at, len(items.seeds) - 1)] == seeds)
            for h in hit.tolist():
                k = int(at[h])
                row = int(of[h]) if size == SEED_WORDS else int(rows[of[h]])
                while k < len(items.seeds) and items.seeds[k] == seeds[h]:
                    pairs.add((row, int(items.seed_items[k])))
                    k += 1
        for row, item in sorted(pairs):
            needed = coverage * len(items.words[item])
            tiles = tile(items.words[item], words[bounds[row]: bounds[row + 1]], needed=needed)
            if tiles and sum(t[2] for t in tiles) >= needed:
                yield first + row, item, tiles


def _windows(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every window of ``size`` words within a row as a row of its own, numbered by its first word."""
    starts = np.flatnonzero(rows[: len(rows) - size + 1] == rows[size - 1:]) if len(rows) >= size else np.zeros(0, int)
    return words[starts[:, None] + np.arange(size)].ravel(), np.repeat(starts, size)


def item_blocks(items: DataFrame, chars: int = BLOCK_CHARS) -> Iterator[Items]:
    """The test items, read one after another and indexed in blocks of about ``chars`` characters."""
    rows = items.select(items["item_id"].cast("bigint"), F.coalesce(items["text"], F.lit(""))).toLocalIterator()
    ids, found, size = [], [], 0
    for item_id, text in rows:
        ids.append(item_id)
        found.append(text)
        size += len(text)
        if size >= chars:
            yield index_items(ids, pa.array(found, pa.string()))
            ids, found, size = [], [], 0
    if ids:
        yield index_items(ids, pa.array(found, pa.string()))


def _report(items: Items, coverage: float):
    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id")
            rows = [{"doc_id": doc_ids[row].as_py(), "item_id": items.ids[item],
                     "coverage": sum(t[2] for t in tiles) / len(items.words[item]), "tiles": len(tiles),
                     "longest": tiles[0][2]} for row, item, tiles in find_items(batch.column("text"), items, coverage)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int32()),
                ("longest", pa.int32())]))

    return report


def contaminated(documents: DataFrame, items: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """One row per document and test item in it: coverage of the item, number of tiles, words in the longest."""
    found = [texts(documents).mapInArrow(_report(block, coverage), _FOUND) for block in item_blocks(items)]
    return reduce(DataFrame.unionByName, found) if found else documents.sparkSession.createDataFrame([], _FOUND)


def drop_contaminated(documents: DataFrame, items: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents that hold no test item, with all their columns."""

    def clean(block: Items):
        def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                mask = np.ones(len(batch), bool)
                mask[[row for row, _, _ in find_items(batch.column("text"), block, coverage)]] = False
                yield batch.filter(pa.array(mask))

        return keep

    for block in item_blocks(items):
        documents = documents.mapInArrow(clean(block), documents.schema)
    return documents


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every corpus document that holds an item of the benchmark, with the item."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))

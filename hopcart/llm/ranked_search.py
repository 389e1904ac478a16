"""Ranked lexical search by sequential reads of impact-sorted lists (NRA).

Every query text is ranked against every document.  A worker cuts its documents into index
segments.  A segment holds one list per query term with the documents that have the term, highest
impact first.  For each query the lists are read from the top, all to the same depth, and every
document met keeps an interval: what it has scored so far, and that plus the most that the lists
it was not met in can still add.  Documents whose upper end falls below the k-th best lower end
are dropped.  Reading goes on until no unread document can enter and the interval of every
remaining one has closed, so members, ties and scores are exact.  No document is looked up out of
order.  The best of all segments are then ranked together.

A term is a run of ASCII letters, digits and characters beyond ASCII, with A-Z folded.  Rarer terms
weigh more, repeats in a document count less and less, and long documents are discounted.  Weights
and scores are integers, so a ranking does not depend on the order of additions.

Null and empty texts have no terms: such documents are never found and such queries find nothing.
Distinct texts under one item_id make one query.  Rows that repeat a doc_id are ranked each for
itself.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopcart.llm.tables import read_table, texts
from hopcart.llm.wordhash import hash_words

BLOCK_CHARACTERS = 8_000_000  # of query text matched in one pass over the documents
SEGMENT_POSTINGS = 2_000_000  # entries of an index segment
FIRST_DEPTH = 64  # entries read of every list before bounds are compared; doubles each time
RANKED = "item_id bigint, doc_id bigint, score bigint"


@dataclass
class Queries:
    """Query texts as numbers: their distinct terms, and per item which terms it has and how often."""

    ids: list[int | None]
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]


def _terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    return hash_words(column, lower=True, punctuation=False, controls=False)


def _query_block(items: list[tuple[int | None, list[str]]]) -> Queries:
    # the texts of an item are joined by a blank, which parts terms
    column = pa.array([" ".join(found) for _, found in items], pa.large_string())
    hashed = [(words, rows + first) for first, _, words, rows in _terms(column)]
    words, rows = (np.concatenate(c) for c in zip(*hashed, strict=True))
    vocabulary, words = np.unique(words, return_inverse=True)
    counted = [np.unique(words[rows == i], return_counts=True) for i in range(len(items))]
    return Queries([i for i, _ in items], vocabulary, [t for t, _ in counted], [n for _, n in counted])


def _query_blocks(items: DataFrame) -> Iterator[Queries]:
    """The queries in blocks of bounded text, one of them on the driver at a time."""
    held, size = [], 0
    whole = items.where("text is not null").groupBy(items["item_id"].cast("bigint").alias("item_id")).agg(
        F.sort_array(F.collect_set(items["text"].cast("string"))).alias("texts"))
    for row in whole.toLocalIterator():
        held.append((row["item_id"], row["texts"]))
        size += sum(map(len, row["texts"]))
        if size >= BLOCK_CHARACTERS:
            yield _query_block(held)
            held, size = [], 0
    if held:
        yield _query_block(held)


def _postings(batch: pa.RecordBatch, vocabulary: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(row of the batch, terms in it) of rows with terms, and (row, query term, occurrences), per slice."""
    for first, last, words, rows in _terms(batch.column("text")):
        lengths = np.bincount(rows, minlength=last - first)
        at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1) if len(vocabulary) else words[:0]
        known = vocabulary[at] == words if len(vocabulary) else np.zeros(len(words), bool)
        pairs, often = np.unique(rows[known] * len(vocabulary) + at[known], return_counts=True)
        filled = np.flatnonzero(lengths)
        width = max(len(vocabulary), 1)
        yield filled + first, lengths[filled], pairs // width + first, pairs % width, often


def _count_terms(vocabulary: np.ndarray):
    """Documents holding each query term; under a null term all documents with terms, and their terms."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, total = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for rows, lengths, _, term, _ in _postings(batch, vocabulary):
                documents, total = documents + len(rows), total + int(lengths.sum())
                holding += np.bincount(term, minlength=len(vocabulary))
        met = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *met.tolist()], pa.int64()), pa.array([documents, *holding[met].tolist()], pa.int64()),
             pa.array([total, *[0] * len(met)], pa.int64())], ["term", "documents", "terms"])

    return count


def read_until_resolved(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents that may be among the k best, ties at the end included, with their exact scores.

    Each list holds (document, impact), highest impact first, every document at most once.
    """
    lower, met = np.zeros(documents, np.int64), np.zeros((len(lists), documents), bool)
    alive = np.ones(documents, bool)
    start, depth = 0, FIRST_DEPTH
    while True:
        bound = np.zeros(len(lists), np.int64)  # the most an unread entry of each list can add
        for i, (document, impact) in enumerate(lists):
            stretch = document[start: start + depth]
            lower[stretch] += impact[start: start + depth]
            met[i, stretch] = True
            if start + depth < len(document):
                bound[i] = impact[start + depth]
        start, depth = start + depth, 2 * depth
        candidates = np.flatnonzero(alive)
        open_lists = np.flatnonzero(bound)
        upper = lower[candidates] + bound.sum()
        for i in open_lists:
            upper[met[i, candidates]] -= bound[i]
        least = np.partition(lower[candidates], -k)[-k] if len(candidates) >= k else 0
        stays = (upper >= least) & (upper > 0)
        alive[candidates[~stays]] = False
        candidates, upper = candidates[stays], upper[stays]
        if not len(open_lists) or (upper == lower[candidates]).all():
            return candidates, lower[candidates]


def _search(queries: Queries, weights: np.ndarray, documents: int, terms: int, k: int, segment: int):
    """The k best documents of every query in each index segment."""

    def best(doc_ids: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((-impact, term))
        row, term, impact = row[order], term[order], impact[order]
        edges = np.searchsorted(term, np.arange(len(queries.vocabulary) + 1))
        for item, own, repeats in zip(queries.ids, queries.terms, queries.repeats, strict=True):
            lists = [(row[edges[t]: edges[t + 1]], impact[edges[t]: edges[t + 1]] * n)
                     for t, n in zip(own, repeats, strict=True) if edges[t] < edges[t + 1]]
            if not lists:
                continue
            found, scores = read_until_resolved(lists, len(doc_ids), k)
            first = np.lexsort((doc_ids[found], -scores))[:k]
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * len(first), pa.int64()), pa.array(doc_ids[found[first]]), pa.array(scores[first])],
                ["item_id", "doc_id", "score"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, held, size = [], [], 0, 0
        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for rows, lengths, row, term, often in _postings(batch, queries.vocabulary):
                discount = np.zeros(len(batch), np.int64)
                discount[rows] = 75 + 25 * lengths * documents // terms
                often = often.astype(np.int64)
                impact = weights[term] * (1_000_000_000 * often // (1000 * often + 12 * discount[row]))
                # only documents that hold a query term get a place in the segment
                own, place = np.unique(row, return_inverse=True)
                ids.append(doc_ids[own])
                parts.append((place + held, term, impact))
                held, size = held + len(own), size + len(row)
                if size >= segment:
                    yield from best(np.concatenate(ids), *map(np.concatenate, zip(*parts, strict=True)))
                    ids, parts, held, size = [], [], 0, 0
        if size:
            yield from best(np.concatenate(ids), *map(np.concatenate, zip(*parts, strict=True)))

    return search


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the k best documents of every item, equal scores by doc_id.

    ``documents`` needs doc_id and text, ``items`` item_id and text.  Documents without doc_id are left out.
    """
    documents = texts(documents).where("doc_id is not null")
    found = [documents.sparkSession.createDataFrame([], RANKED)]
    for queries in _query_blocks(items):
        counts = {r["term"]: r for r in documents.select("text").mapInArrow(
            _count_terms(queries.vocabulary), "term bigint, documents bigint, terms bigint")
            .groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).collect()}
        if None not in counts or not counts[None]["documents"]:
            continue
        total = counts.pop(None)
        weights = np.zeros(len(queries.vocabulary), np.int64)
        for term, row in counts.items():
            weights[term] = math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * row["documents"] + 1)))
        found.append(documents.mapInArrow(
            _search(queries, weights, total["documents"], total["terms"], k, SEGMENT_POSTINGS), RANKED))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, found).where("score > 0").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents of the corpus that match each benchmark item best."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))

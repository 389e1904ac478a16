"""Packs tokenised documents into fixed-length training sequences with little padding.

Documents longer than a sequence are cut into full pieces and a rest.  Packing then
needs only how many pieces there are of each length: lengths are placed longest first,
each into the emptiest pack pattern with room (shortest pack first), and a pattern's
count says how many sequences share it.  That plan has a size set by the sequence
length, not by the corpus.  Pieces find their place in it by their rank among the
pieces of equal length; ranks are counted per input partition, so that a length shared
by many documents is never sorted or gathered in one task.

Null texts count as empty; an empty text still gives the closing id.  Rows with equal
or null doc_id are packed each on its own.  An empty table gives no rows.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopcart.llm.tables import materialise, read_table, texts
from hopcart.llm.tokens import encoder, tokenizer_file

SEQUENCE_TOKENS = 4096
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
_PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, part int,"
           " local_rank bigint")


def plan_packs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Placements (length, first rank, number of pieces, first sequence, offset).

    ``counts`` gives the number of pieces per length.  Pieces of one placement go, in
    order of rank, to consecutive sequences, all at the same offset.
    """
    placements = []
    packs: list[tuple[int, int, int]] = []  # used tokens, first sequence, sequences that share the pattern
    sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            if packs and packs[0][0] + length <= capacity:
                used, first, size = heapq.heappop(packs)
                taken = min(size, left)
                if taken < size:
                    heapq.heappush(packs, (used, first + taken, size - taken))
            else:
                used, first, taken = 0, sequences, left
                sequences += left
            placements.append((length, rank, taken, first, used))
            if used + length < capacity:
                heapq.heappush(packs, (used + length, first, taken))
            rank, left = rank + taken, left - taken
    return placements


def _cut(definition: str, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = memoryview(encode(text.as_py()) + end)
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start: 4 * (start + capacity)]
                    length = len(piece) // 4
                    rows.append((doc_id, start, length, zlib.crc32(piece), total, part, int(seen[length])))
                    seen[length] += 1
            columns = list(zip(*rows, strict=True)) or [()] * 7
            kinds = [pa.int64()] * 5 + [pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part",
                                              "local_rank"])

    return cut


def _place(plan: np.ndarray):
    """Sequence and offset of each piece from its length and rank; ``plan`` is sorted by both."""

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = plan[:, 0].astype(np.float64) * 2.0**40 + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(k).to_numpy() for k in ("length", "rank"))
            at = np.searchsorted(keys, length.astype(np.float64) * 2.0**40 + rank, "right") - 1
            chosen = plan[at]
            keep = [batch.column(k) for k in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")]
            yield pa.RecordBatch.from_arrays(
                [*keep, pa.array(chosen[:, 3] + rank - chosen[:, 1]), pa.array(chosen[:, 4])],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return place


def pack_documents(documents: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, start (ids of its document before it), length, ids_crc32,
    doc_tokens, sequence_id and offset there.  ``definition`` is a tokenizer's JSON text."""
    pieces = materialise(texts(documents).mapInArrow(_cut(definition, capacity, end_id), _PIECES), "packing")
    per_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    per_part = materialise(per_part, "packing-counts")
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(sorted(plan_packs(counts, capacity)), np.int64).reshape(-1, 5)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["part", "length"]).withColumn("rank", F.col("before") + F.col("local_rank"))
    return ranked.mapInArrow(_place(plan), "doc_id bigint, start bigint, length bigint, ids_crc32 bigint,"
                                           " doc_tokens bigint, sequence_id bigint, offset bigint")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the corpus packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file(TOKENIZER))

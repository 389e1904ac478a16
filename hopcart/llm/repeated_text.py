"""Removal of long passages that already stand earlier in the corpus.

A byte goes when a string of MIN_LENGTH bytes that covers it also starts earlier: in a document with a
smaller doc_id, or further up in the same one.  Repeats are found with suffix arrays over small,
complete parts of the corpus:

1. Every string of MIN_LENGTH bytes is filed under its anchor, the one short string in it that a hash
   ranks lowest.  Neighbouring strings mostly share their anchor, so a document is cut into segments
   of about 40 starts.  Equal strings have equal anchors, wherever they stand.
2. Segments meet by anchor.  Of equal segments the first stays and the others are repeats as a whole.
   An anchor with one segment left has nothing more to compare.
3. The different segments of an anchor go to one task, which sorts their suffixes and takes the
   Burrows-Wheeler transform.  Breadth-first backward extension finds the borders between suffixes by
   increasing common prefix: first borders with none, then those with one byte, and so on.  It stops at
   MIN_LENGTH.  Suffixes without a border between them share a string of that length, and all but the
   first of them are repeats.

An anchor in very many different segments is not gathered: there every string of MIN_LENGTH bytes is
filed under itself.  Texts are written once, bucketed by doc_id, so that later steps read them in
place instead of shuffling them again.

Null texts count as empty.  Rows without doc_id come before all others.  Rows that repeat a doc_id are
documents of their own, in order of their texts.  Other columns are ignored, and an empty table gives
an empty result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopcart.llm.tables import materialise, read_table, texts
from hopcart.llm.wordhash import mix
from hopcart.session import work_dir

MIN_LENGTH = 100
ANCHOR = 24  # bytes of an anchor
SLICE_BYTES = 1 << 19  # text cut into segments at a time; a longer text is cut alone
STRETCH = 1_500_000  # segments that a task compares before it passes them on
BLOCK_SEGMENTS = 1_500_000  # segments that meet in a task at a time
SHARE_BYTES = 3_000_000  # text in a suffix array
HOT_SEGMENTS = 50_000  # different segments of an anchor that one task may gather
HOT_DOCUMENTS = 1e-4  # the same as a share of all documents, for large corpora
_NO_ID = -(1 << 63)
_SEGMENT = np.dtype([("anchor", "<u8"), ("digest", "<u8"), ("doc", "<i8"), ("copy", "<i4"), ("start", "<i4"),
                     ("starts", "<i4"), ("kind", "u1")])
_OPEN, _REPEAT, _HOT = 0, 1, 2
_PLACES = "doc_id bigint, copy int, start int, starts int"
_MULTIPLIER = 0xD1342543DE82EF95


@lru_cache(maxsize=1)
def _codes(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for every byte value, and powers that make sums of them depend on order."""
    codes = np.random.default_rng(31).integers(0, 1 << 63, 256, dtype=np.int64).astype(np.uint64)
    up, down = np.full(n, _MULTIPLIER, np.uint64), np.full(n, pow(_MULTIPLIER, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return codes, np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def cut(text: np.ndarray, edges: np.ndarray, length: int, single: bool = False) -> tuple[np.ndarray, ...]:
    """The segments of some texts that stand one after another: (text, start in it, starts, anchor, digest).

    A segment stands for ``starts`` neighbouring strings of ``length`` bytes with one anchor; with
    ``single``, for one string.
    """
    if len(text) < length:
        return (*[np.zeros(0, np.int64)] * 3, *[np.zeros(0, np.uint64)] * 2)
    codes, up, down = _codes(max(2 * SLICE_BYTES, len(text)))
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(codes[text] * up[: len(text)], out=sums[1:])
    whole = np.ones(len(text) + 1, bool)
    for end, begin in zip(edges[1:], edges[:-1], strict=True):
        whole[max(begin, end - length + 1): end] = False
    whole = whole[: len(text) - length + 1]
    if single:
        heads = tails = np.flatnonzero(whole)
        at = heads
    else:
        grams = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(text) - ANCHOR + 1])
        ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        at = (_lowest(ranked, length - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        change = np.flatnonzero((at[1:] != at[:-1]) | ~whole[1:] | ~whole[:-1])
        heads, tails = np.r_[0, change + 1], np.r_[change, len(at) - 1]
        heads, tails = heads[whole[heads]], tails[whole[heads]]
        at = at[heads]
    size = (tails - heads + length).astype(np.uint64)
    digest = mix((sums[tails + length] - sums[heads]) * down[heads] + size)
    row = np.searchsorted(edges, heads, "right") - 1
    return row, heads - edges[row], tails - heads + 1, digest if single else grams[at], digest


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column, and where each text starts and ends in them."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    edges = np.frombuffer(column.buffers()[1], kind)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), edges


def _segments(batches: Iterable[pa.RecordBatch], length: int, single: bool) -> Iterator[np.ndarray]:
    for batch in batches:
        data, edges = _buffers(batch.column("text"))
        doc, copy = batch.column("doc_id").to_numpy(), batch.column("copy").to_numpy()
        shift = batch.column("start").to_numpy() if "start" in batch.schema.names else np.zeros(len(batch), np.int32)
        first = 0
        while first < len(batch):
            last = max(int(np.searchsorted(edges, edges[first] + SLICE_BYTES, "right")) - 1, first + 1)
            row, start, starts, anchor, digest = cut(
                data[edges[first]: edges[last]], edges[first: last + 1] - edges[first], length, single)
            found = np.zeros(len(row), _SEGMENT)
            found["doc"], found["copy"], found["start"] = doc[row + first], copy[row + first], start + shift[row + first]
            found["starts"], found["anchor"], found["digest"] = starts, anchor, digest
            yield found
            first = last


def _stretches(found: Iterator[np.ndarray], size: int) -> Iterator[np.ndarray]:
    held, total = [], 0
    for part in found:
        held.append(part)
        total += len(part)
        if total >= size:
            yield np.concatenate(held)
            held, total = [], 0
    if total:
        yield np.concatenate(held)


def _heads(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values starts in sorted columns."""
    change = np.ones(len(columns[0]), bool)
    change[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return change


def _mark_repeats(found: np.ndarray) -> np.ndarray:
    """Segments by anchor and digest, all but the first of equal ones marked as repeats."""
    found = found[np.lexsort((found["start"], found["copy"], found["doc"], found["digest"], found["anchor"]))]
    found["kind"][~_heads(found["anchor"], found["digest"])] = _REPEAT
    return found


def _pack(found: np.ndarray, block: np.ndarray) -> pa.RecordBatch:
    """One binary value per block, bytes of equal meaning side by side so that they compress well."""
    order = np.argsort(block, kind="stable")
    found, block = found[order], block[order]
    edges = np.r_[np.flatnonzero(_heads(block)), len(block)]
    return pa.RecordBatch.from_arrays(
        [pa.array(block[edges[:-1]].astype(np.int64)),
         pa.array([found[a:b].view(np.uint8).reshape(-1, _SEGMENT.itemsize).T.tobytes()
                   for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())], ["block", "segments"])


def _unpack(value: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(value, np.uint8).reshape(_SEGMENT.itemsize, -1).T).view(_SEGMENT).ravel()


def _count_anchors(length: int):
    """Anchors met at least twice in a stretch of segments, with their counts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stretch in _stretches(_segments(batches, length, False), STRETCH):
            anchor, often = np.unique(stretch["anchor"], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[often > 1].astype(np.int64)), pa.array(often[often > 1])], ["anchor", "n"])

    return count


def _file(length: int, single: bool, hot: np.ndarray, blocks: int):
    """Segments on their way to the block of their anchor; those of hot anchors are spread by digest."""

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stretch in _stretches(_segments(batches, length, single), STRETCH):
            stretch = _mark_repeats(stretch)
            to = stretch["anchor"].copy()
            if len(hot):
                at = np.minimum(np.searchsorted(hot, to), len(hot) - 1)
                stretch["kind"][(hot[at] == to) & (stretch["kind"] == _OPEN)] = _HOT
            spread = stretch["kind"] != _OPEN
            to[spread] = stretch["digest"][spread]
            repeats = stretch["kind"] == _REPEAT  # settled already, so any block will do
            to[repeats] += stretch["doc"][repeats].astype(np.uint64)
            yield _pack(stretch, mix(to) % np.uint64(blocks))

    return send


def _meet(length: int, most: int):
    """Repeats, with a null anchor, and segments that must be compared with others of their anchor."""

    def meet(table: pa.Table) -> pa.Table:
        found = np.concatenate([_unpack(v.as_py()) for v in table["segments"]])
        settled = found[found["kind"] == _REPEAT]
        found = _mark_repeats(found[found["kind"] != _REPEAT])
        settled, found = np.r_[settled, found[found["kind"] == _REPEAT]], found[found["kind"] != _REPEAT]
        heads = np.flatnonzero(_heads(found["anchor"])) if len(found) else np.zeros(0, int)
        members = np.repeat(np.diff(np.r_[heads, len(found)]), np.diff(np.r_[heads, len(found)]))
        large = (members > most) | (found["kind"] == _HOT)
        asked = (members > 1) | large
        found, large = found[asked], large[asked]
        both = np.r_[settled, found]
        open_ = np.arange(len(both)) >= len(settled)
        return pa.table({"doc_id": both["doc"], "copy": both["copy"], "start": both["start"], "starts": both["starts"],
                         "anchor": pa.array(both["anchor"].astype(np.int64), mask=~open_),
                         "large": np.r_[np.zeros(len(settled), bool), large]})

    return meet


def sort_suffixes(text: np.ndarray, length: int) -> np.ndarray:
    """Suffixes in order of more than ``length`` of their bytes, by doubling the part that is sorted."""
    wide, key = text.astype(np.uint64), np.zeros(len(text), np.uint64)
    for i in range(8):
        key |= np.roll(wide, -i) << np.uint64(56 - 8 * i)
    sorted_bytes = 8
    while True:
        order = np.argsort(key)
        rank = np.empty(len(text), np.uint64)
        rank[order] = np.cumsum(_heads(key[order])).astype(np.uint64)
        if sorted_bytes > length:
            return order
        key = (rank << np.uint64(32)) | np.roll(rank, -sorted_bytes)
        sorted_bytes *= 2


def prefix_borders(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares fewer than ``length`` bytes with the one sorted before it.

    ``tail`` is where the rest of each suffix stands once its first byte is taken off.  Two neighbours
    with the same first byte share one byte more than the least that is shared between their tails, so
    the borders of one value lead backwards to all borders of the next.
    """
    transform = text[order - 1]
    tail = np.argsort(transform, kind="stable")
    border = _heads(transform[tail])
    inside = np.flatnonzero(~border)
    before, after = tail[inside - 1], tail[inside]
    for _ in range(1, length):
        passed = np.cumsum(border, dtype=np.int32)
        split = passed[before] != passed[after]
        border[inside[split]] = True
        inside, before, after = inside[~split], before[~split], after[~split]
        if not len(inside):
            break
    return border


def later_copies(pieces: list[bytes], places: np.ndarray, length: int) -> np.ndarray:
    """(piece, first start, starts) of runs of strings that also start at an earlier place.

    ``places`` orders the pieces' first bytes in the corpus.  Pieces don't hold the byte 0xFF.
    """
    text = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8)
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes + 1) - sizes - 1
    piece = np.repeat(np.arange(len(pieces)), sizes + 1)
    offset = np.arange(len(text)) - begins[piece]
    place = np.where(offset + length <= sizes[piece], places[piece] + offset, np.iinfo(np.int64).max)
    order = sort_suffixes(text, length)
    border = prefix_borders(text, order, length)
    first = np.minimum.reduceat(place[order], np.flatnonzero(border))[np.cumsum(border) - 1]
    later = np.zeros(len(text) + 1, bool)
    later[order] = (place[order] > first) & (offset[order] + length <= sizes[piece[order]])
    heads = np.flatnonzero(later[:-1] & ~np.r_[False, later[:-2]])
    tails = np.flatnonzero(later[:-1] & ~later[1:])
    return np.stack([piece[heads], offset[heads], tails - heads + 1], 1)


def _compare(length: int):
    def compare(table: pa.Table) -> pa.Table:
        doc, copy, start = (table[c].to_numpy() for c in ("doc_id", "copy", "start"))
        order = np.lexsort((start, copy, doc))
        document = np.zeros(len(order), np.int64)
        document[order] = np.cumsum(_heads(doc[order], copy[order]))
        found = later_copies(table["text"].to_pylist(), (document << 32) + start, length)
        at = found[:, 0]
        return pa.table({"doc_id": doc[at], "copy": copy[at], "start": (start[at] + found[:, 1]).astype(np.int32),
                         "starts": found[:, 2].astype(np.int32)})

    return compare


def _pieces(length: int):
    """The texts of asked segments."""

    def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, edges = _buffers(batch.column("text"))
            asked = batch.column("asked").flatten()
            row = np.repeat(np.arange(len(batch)), np.diff(batch.column("asked").offsets.to_numpy()))
            copy, start, starts = (asked.field(c).to_numpy() for c in ("copy", "start", "starts"))
            own = np.flatnonzero(copy == batch.column("copy").to_numpy()[row])
            begin = edges[row[own]] + start[own]
            end = begin + starts[own] + length - 1
            for a in range(0, len(own), 20_000):
                part = slice(a, a + 20_000)
                yield pa.RecordBatch.from_arrays(
                    [asked.field("anchor").take(pa.array(own[part])), batch.column("doc_id").take(pa.array(row[own[part]])),
                     pa.array(copy[own[part]]), pa.array(start[own[part]]),
                     pa.array([data[i:j].tobytes() for i, j in zip(begin[part], end[part], strict=True)], pa.binary())],
                    ["anchor", "doc_id", "copy", "start", "text"])

    return slices


def _remove(length: int):
    """The bytes that stay of every document, and the runs that go."""

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, edges = _buffers(batch.column("text"))
            copies, removed, kept = batch.column("copy").to_pylist(), [], []
            for i, found in enumerate(batch.column("repeats")):
                runs, text = [], data[edges[i]: edges[i + 1]].tobytes()
                for r in sorted((r["start"], r["starts"]) for r in found.as_py() or () if r["copy"] == copies[i]):
                    if runs and r[0] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], r[0] + r[1] + length - 1)
                    else:
                        runs.append({"start": r[0], "end": r[0] + r[1] + length - 1})
                stays = zip([0, *(r["end"] for r in runs)], [*(r["start"] for r in runs), len(text)], strict=True)
                kept.append(b"".join(text[a:b] for a, b in stays) if runs else text)
                removed.append(runs)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(edges)), pa.array(kept, pa.binary()),
                 pa.array(removed, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})))],
                ["doc_id", "n_bytes", "kept", "removed"])

    return remove


def _bucketed(documents: DataFrame) -> DataFrame:
    """doc_id, copy (which of the rows with this doc_id) and text, stored in buckets of doc_id."""
    spark = documents.sparkSession
    name = f"texts_{uuid.uuid4().hex}"
    same_id = Window.partitionBy("doc_id").orderBy("text")
    (texts(documents).withColumn("doc_id", F.coalesce("doc_id", F.lit(_NO_ID)))
     .select("doc_id", (F.row_number().over(same_id) - 1).alias("copy"), "text")
     .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id")
     .option("path", work_dir(spark, "repeated-text-documents")).option("compression", "zstd").saveAsTable(name))
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name: the files stay
    return stored


def _with_texts(stored: DataFrame, found: DataFrame, fields: list[str], name: str, how: str) -> DataFrame:
    """Documents with the rows of ``found`` that belong to their doc_id, as one list."""
    listed = found.groupBy("doc_id").agg(F.collect_list(F.struct(*fields)).alias(name))
    return stored.join(listed.hint("shuffle_hash"), "doc_id", how)


def remove_repeated_text(documents: DataFrame, length: int = MIN_LENGTH) -> DataFrame:
    """doc_id, n_bytes, kept (the bytes that stay) and removed (runs from start to before end) of every document."""
    stored = _bucketed(documents)
    totals = stored.agg(F.count(F.lit(1)).alias("documents"), F.sum(F.octet_length("text")).alias("bytes")).first()
    most = max(HOT_SEGMENTS, int(HOT_DOCUMENTS * totals["documents"]))
    # at most as many as segments / most, a number that does not grow with the corpus
    hot = (stored.mapInArrow(_count_anchors(length), "anchor bigint, n bigint").groupBy("anchor")
           .agg(F.sum("n").alias("n")).where(F.col("n") > most).select("anchor").collect())
    hot = np.sort(np.array([r["anchor"] for r in hot], np.int64).astype(np.uint64))
    blocks = max(64, (totals["bytes"] or 0) // (30 * BLOCK_SEGMENTS))
    packed, met = "block bigint, segments binary", f"{_PLACES}, anchor bigint, large boolean"
    segments = materialise(stored.mapInArrow(_file(length, False, hot, blocks), packed)
                           .groupBy("block").applyInArrow(_meet(length, most), met), "repeated-text-segments")
    repeats = segments.where("anchor is null").drop("anchor", "large")

    asked = segments.where("anchor is not null and not large")
    fields = ["copy", "start", "starts", "anchor"]
    size = asked.agg(F.sum(F.col("starts") + length)).first()[0] or 0
    if size:
        share = F.pmod(F.xxhash64("anchor"), F.lit(size // SHARE_BYTES + 1))
        pieces = _with_texts(stored, asked, fields, "asked", "inner").mapInArrow(
            _pieces(length), "anchor bigint, doc_id bigint, copy int, start int, text binary")
        repeats = repeats.unionByName(pieces.groupBy(share.alias("share")).applyInArrow(_compare(length), _PLACES))
    large = segments.where("large")
    if not large.isEmpty():
        pieces = _with_texts(stored, large, fields, "asked", "inner").mapInArrow(
            _pieces(length), "anchor bigint, doc_id bigint, copy int, start int, text binary")
        none = np.zeros(0, np.uint64)
        repeats = repeats.unionByName(
            pieces.mapInArrow(_file(length, True, none, blocks), packed).groupBy("block")
            .applyInArrow(_meet(length, most), met).where("anchor is null").drop("anchor", "large"))
    return _with_texts(stored, repeats, fields[:3], "repeats", "left").mapInArrow(
        _remove(length), "doc_id bigint, n_bytes bigint, kept binary, removed array<struct<start:int,end:int>>"
    ).withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))


def corpus_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what stays."""
    found = remove_repeated_text(read_table(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, r: total + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))

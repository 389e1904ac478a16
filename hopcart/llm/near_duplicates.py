"""Groups of near-duplicate documents: an exact similarity join on five-word shingles.

Two documents link when the Jaccard similarity of their shingle sets is 0.75 or more, and
linked documents form a component.  The join is a product of the document-by-shingle incidence
matrix with itself, cut down before it is computed:

1. Documents with equal sets are one row of the matrix.
2. Rows are sorted by one global order, frequent shingles last.  Similar rows must share a
   number of shingles, set by their sizes, among the first third or so; only those entries are
   kept, in blocks of columns.
3. In each column with several rows, the smallest row is the hub.  Partial products count how
   many columns a row shares with each hub.  A row stays with its strongest hubs and drops the
   rest as long as less than half of the number that similar rows must share is lost, so two
   similar rows always meet at one hub.  Rows that are like no other drop out here.
4. The rows of a hub are multiplied in full, accumulating overlap counts.  Pairs below the bound
   for their sizes are discarded, and a block returns only as many links as connect its rows,
   however many pairs it finds.
5. A hub with many rows is first compared with one of them.  The rows like that one are connected
   already, so only the others are multiplied with all rows, block by block.  A large group of near
   copies thus costs about as much as it has rows.

Every step splits by hash into blocks sized from the data, and a hub's rows into blocks of
fixed size.  No bound on partners or candidates exists anywhere.

Words are runs of characters other than 0x20 and 0x09-0x0D with A-Z folded.  A document with one
to four words has its whole sequence as only shingle.  Null, empty and blank texts have no
shingles and link with nothing, not even each other.  Rows with equal doc_id are treated as
documents that may link; rows without doc_id link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcart.llm.tables import materialise, read_table, texts
from hopcart.llm.wordhash import distinct_per_row, hash_words, mix, shingles
from hopcart.operators.graph import connected_components

BLOCK_ENTRIES = 1_500_000  # matrix entries multiplied in a task at a time
BLOCK_ROWS = 256  # rows of a hub multiplied with as many others
BROADCAST_IDS = 5_000_000  # doc_ids sent to every task to leave out texts that nothing asks for
DENSE_CELLS = 4_000_000  # cells of a dense stripe of a block
FREQUENT_SHARE = 5e-4  # of all documents: shingles ordered last
_ENTRY = np.dtype([("column", "<u8"), ("row", "<u8"), ("size", "<u4")])
_PARTIAL = np.dtype([("row", "<u8"), ("hub", "<u8"), ("shared", "<u4"), ("size", "<u4")])


def _least_overlap(size: np.ndarray) -> np.ndarray:
    """Shingles that a set of this size shares with any similar one, at the least."""
    return -(-3 * size // 4)


def _early_overlap(size: np.ndarray) -> np.ndarray:
    """How many of the shared shingles the kept part of a row must hold."""
    return 1 + size // 10


def _sets(column: pa.Array, frequent: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, shingles, row of each) per slice: distinct, in global order within a row."""
    for first, last, words, rows in hash_words(column, lower=True):
        found, of = shingles(words, rows)
        found = found >> np.uint64(1)
        if len(frequent) and len(found):
            at = np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)
            found = found | ((frequent[at] == found).astype(np.uint64) << np.uint64(63))
        yield first, last, *distinct_per_row(found, of)


def _row_keys(found: np.ndarray, of: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for each row's set, equal for equal sets, and its size; 0 for an empty set."""
    sizes = np.bincount(of, minlength=rows)
    keys = np.zeros(rows, np.uint64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        starts = (np.cumsum(sizes) - sizes)[filled]
        bare = found & np.uint64((1 << 63) - 1)
        keys[filled] = mix(np.add.reduceat(mix(bare), starts) + sizes[filled].astype(np.uint64))
    return keys, sizes


def _count_frequent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles found at least three times in a stretch of the input, with their counts."""
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        often = counts > 2
        return pa.RecordBatch.from_arrays([pa.array(values[often].astype(np.int64)), pa.array(counts[often])],
                                          ["shingle", "n"])

    for batch in batches:
        for _, _, found, _ in _sets(batch.column("text"), np.zeros(0, np.uint64)):
            held.append(found)
            size += len(found)
            if size > 4_000_000:
                yield counted()
                held, size = [], 0
    if size:
        yield counted()


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, sizes = np.zeros(len(batch), np.uint64), np.zeros(len(batch), np.int64)
        for first, last, found, of in _sets(batch.column("text"), np.zeros(0, np.uint64)):
            keys[first:last], sizes[first:last] = _row_keys(found, of, last - first)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(keys.astype(np.int64))],
                                         ["doc_id", "n_shingles", "row"])


def _by_block(entries: np.ndarray, block: np.ndarray) -> pa.RecordBatch:
    """Entries packed into one binary value per block."""
    order = np.argsort(block, kind="stable")
    entries, block = entries[order], block[order]
    edges = np.r_[np.flatnonzero(np.r_[True, block[1:] != block[:-1]]), len(block)] if len(block) else np.zeros(1, int)
    return pa.RecordBatch.from_arrays(
        [pa.array(block[edges[:-1]].astype(np.int64)),
         pa.array([entries[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())],
        ["block", "entries"])


def _entries(frequent: np.ndarray, blocks: int):
    """The kept part of every row, each distinct set once per task, by blocks of columns."""

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            for first, last, found, of in _sets(batch.column("text"), frequent):
                keys, sizes = _row_keys(found, of, last - first)
                new = np.zeros(last - first, bool)
                for i, key in enumerate(keys.tolist()):
                    if key not in done:
                        done.add(key)
                        new[i] = True
                starts = np.cumsum(sizes) - sizes
                kept = sizes - _least_overlap(sizes) + _early_overlap(sizes)
                keep = new[of] & (np.arange(len(of)) - starts[of] < kept[of])
                entries = np.zeros(np.count_nonzero(keep), _ENTRY)
                entries["column"], entries["row"], entries["size"] = found[keep], keys[of[keep]], sizes[of[keep]]
                yield _by_block(entries, mix(entries["column"]) % np.uint64(blocks))

    return emit


def _unpack(table: pa.Table, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(v.as_py() for v in table["entries"]), kind)


def _heads(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values starts in sorted columns."""
    change = np.ones(len(columns[0]), bool)
    change[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(change)


def _partial_products(blocks: int):
    """How many columns of this block each row shares with each hub."""

    def multiply(table: pa.Table) -> pa.Table:
        entries = _unpack(table, _ENTRY)
        entries = entries[np.lexsort((entries["row"], entries["column"]))]
        entries = entries[_heads(entries["column"], entries["row"])]  # a set may come from several tasks
        heads = _heads(entries["column"])
        counts = np.diff(np.r_[heads, len(entries)])
        hubs = np.repeat(entries["row"][heads], counts)
        shared = np.repeat(counts, counts) > 1
        entries, hubs = entries[shared], hubs[shared]
        order = np.lexsort((hubs, entries["row"]))
        entries, hubs = entries[order], hubs[order]
        heads = _heads(entries["row"], hubs) if len(entries) else np.zeros(0, int)
        partial = np.zeros(len(heads), _PARTIAL)
        partial["row"], partial["hub"], partial["size"] = entries["row"][heads], hubs[heads], entries["size"][heads]
        partial["shared"] = np.diff(np.r_[heads, len(entries)])
        return pa.Table.from_batches([_by_block(partial, mix(partial["row"]) % np.uint64(blocks))])

    return multiply


def _choose_hubs(table: pa.Table) -> pa.Table:
    """The hubs that each row stays with."""
    partial = _unpack(table, _PARTIAL)
    partial = partial[np.lexsort((partial["hub"], partial["row"]))]
    heads = _heads(partial["row"], partial["hub"]) if len(partial) else np.zeros(0, int)
    shared = np.add.reduceat(partial["shared"].astype(np.int64), heads) if len(heads) else np.zeros(0, np.int64)
    partial = partial[heads]
    order = np.lexsort((partial["hub"], shared, partial["row"]))  # weakest hub first
    partial, shared = partial[order], shared[order]
    heads = _heads(partial["row"]) if len(partial) else np.zeros(0, int)
    total = np.cumsum(shared)
    before = np.repeat((total - shared)[heads], np.diff(np.r_[heads, len(partial)]))
    size = partial["size"].astype(np.int64)
    stays = 2 * (total - before) >= _early_overlap(_least_overlap(size))
    return pa.table({"row": partial["row"][stays].astype(np.int64), "hub": partial["hub"][stays].astype(np.int64)})


def _shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole set of each asked row; texts whose set isn't the asked one are left out."""
    for batch in batches:
        asked = batch.column("row").to_numpy().astype(np.uint64)
        for first, last, found, of in _sets(batch.column("text"), np.zeros(0, np.uint64)):
            keys, sizes = _row_keys(found, of, last - first)
            ends = np.cumsum(sizes)
            rows = np.flatnonzero(keys == asked[first:last])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[rows].astype(np.int64)), batch.column("hubs").take(pa.array(rows + first)),
                 pa.array([found[ends[i] - sizes[i]: ends[i]].tobytes() for i in rows], pa.binary())],
                ["row", "hubs", "shingles"])


def link_rows(rows: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the same rows as all similar pairs do, from the product of their sets."""
    sizes = np.array([len(s) for s in sets])
    values, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = counts > 1
    position = np.cumsum(common) - 1
    keep = common[columns]
    columns, owner, width = position[columns[keep]], owner[keep], int(common.sum())
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    stripe = max(DENSE_CELLS // len(sets), 1)
    order = np.argsort(columns, kind="stable")
    columns, owner = columns[order], owner[order]
    for start in range(0, width, stripe):
        a, b = np.searchsorted(columns, (start, start + stripe))
        dense = np.zeros((len(sets), min(stripe, width - start)), np.float32)
        dense[owner[a:b], columns[a:b] - start] = 1
        overlap += dense @ dense.T
    similar = 100 * overlap >= 75 * (sizes[:, None] + sizes[None, :] - overlap)
    np.fill_diagonal(similar, True)
    labels = np.arange(len(sets))
    while True:
        new = np.where(similar, labels[None, :], len(sets)).min(1)
        if (new == labels).all():
            break
        labels = new
    return [(int(rows[i]), int(rows[j])) for i, j in enumerate(labels) if i != j]


def _multiply_hubs(table: pa.Table) -> pa.Table:
    """Links within every (hub, pair of row blocks) of this task's share."""
    keys = np.stack([table[k].to_numpy() for k in ("hub", "first", "second")])
    order = np.lexsort((table["row"].to_numpy(), *keys))
    rows, shingle_sets = table["row"].to_numpy()[order], table["shingles"]
    heads = _heads(*keys[:, order])
    links = []
    for a, b in zip(heads, np.r_[heads[1:], len(order)], strict=True):
        own, at = np.unique(rows[a:b], return_index=True)
        if len(own) > 1:
            links += link_rows(own, [np.frombuffer(shingle_sets[int(order[a + i])].as_py(), np.uint64) for i in at])
    found = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"src": found[:, 0], "dst": found[:, 1]})


def _links(documents: DataFrame, described: DataFrame) -> DataFrame:
    """(src, dst) between rows of the matrix, enough to connect all that are similar."""
    totals = described.agg(F.count(F.lit(1)).alias("documents"), F.sum("n_shingles").alias("entries")).first()
    least = max(50, int(FREQUENT_SHARE * totals["documents"]))
    # at most entries / least shingles, a number that does not grow with the corpus
    often = (documents.mapInArrow(_count_frequent, "shingle bigint, n bigint").groupBy("shingle")
             .agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("shingle").collect())
    frequent = np.sort(np.array([r["shingle"] for r in often], np.int64).astype(np.uint64))
    blocks = max(64, int((totals["entries"] or 0) * 0.35 / BLOCK_ENTRIES) + 1)
    packed = "block bigint, entries binary"
    hubs = materialise(
        documents.mapInArrow(_entries(frequent, blocks), packed)
        .groupBy("block").applyInArrow(_partial_products(blocks), packed)
        .groupBy("block").applyInArrow(_choose_hubs, "row bigint, hub bigint"), "near-duplicates-hubs")
    # hubs that kept a single row have nothing to compare
    sizes = hubs.groupBy("hub").agg(F.count(F.lit(1)).alias("rows"), F.min("row").alias("centre")).where("rows > 1")
    asked = materialise(
        hubs.join(sizes, "hub").groupBy("row").agg(F.collect_list(F.struct("hub", "rows", "centre")).alias("hubs"))
        .join(described.where("doc_id is not null").groupBy("row").agg(F.min("doc_id").alias("doc_id")), "row"),
        "near-duplicates-rows")
    if asked.count() <= BROADCAST_IDS:  # beyond, all texts are shuffled to their ids
        documents = documents.join(F.broadcast(asked.select("doc_id")), "doc_id", "left_semi")
    sets = materialise(documents.join(asked, "doc_id").select("row", "hubs", "text").mapInArrow(
        _shingle_sets, f"row bigint, hubs {asked.schema['hubs'].dataType.simpleString()}, shingles binary"),
        "near-duplicates-sets")
    members = sets.select("row", "shingles", F.explode("hubs").alias("h")).select("row", "shingles", "h.*")
    small = members.where(F.col("rows") <= BLOCK_ROWS).select(
        "row", "shingles", "hub", F.lit(0).alias("first"), F.lit(0).alias("second"))
    near, cells = _around_centres(members.where(F.col("rows") > BLOCK_ROWS), sets)
    share = F.pmod(F.xxhash64("hub", "first", "second"), F.lit(4 * blocks))
    return small.unionByName(cells).groupBy(share.alias("share")).applyInArrow(
        _multiply_hubs, "src bigint, dst bigint").unionByName(near)


def _like_centre(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each row is similar to the centre of its hub."""
    for batch in batches:
        like = []
        for own, centre in zip(batch.column("shingles"), batch.column("centre_shingles"), strict=True):
            a, b = (np.frombuffer(s.as_buffer(), np.uint64) for s in (own, centre))
            shared = len(np.intersect1d(a, b, assume_unique=True))
            like.append(100 * shared >= 75 * (len(a) + len(b) - shared))
        names = ["hub", "row", "rows", "centre", "shingles"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(like, pa.bool_())], [*names, "like"])


def _around_centres(members: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links of large hubs' rows to the hub's centre, and the cells in which the other rows meet all rows."""
    # one row per large hub, written out so that Spark can split a hub's rows in the join below
    centres = materialise(sets.join(members.select(F.col("centre").alias("row")).distinct(), "row", "left_semi").select(
        F.col("row").alias("centre"), F.col("shingles").alias("centre_shingles")), "near-duplicates-centre-sets")
    compared = materialise(members.join(centres, "centre").mapInArrow(
        _like_centre, "hub bigint, row bigint, rows bigint, centre bigint, shingles binary, like boolean"),
        "near-duplicates-centres")
    near = compared.where("like and row <> centre").select(F.col("row").alias("src"), F.col("centre").alias("dst"))
    others = compared.where("not like").groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("height"))
    placed = compared.join(others, "hub").withColumn("width", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int"))

    def along(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    def own(parts: str) -> Column:
        return F.pmod(F.xxhash64("row"), F.col(parts)).cast("int")

    cells = placed.select("row", "shingles", "hub", along("height").alias("first"), own("width").alias("second")).unionByName(
        placed.where("not like").select("row", "shingles", "hub", own("height").alias("first"), along("width").alias("second")))
    return near, cells


def near_duplicate_components(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of every document."""
    documents = texts(documents)
    described = materialise(documents.mapInArrow(_describe, "doc_id bigint, n_shingles bigint, row bigint"),
                            "near-duplicates-documents")
    named = described.where("doc_id is not null and n_shingles > 0")
    links = materialise(_links(documents, described), "near-duplicates-links")
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    labels = connected_components(both.select(F.col("src").alias("id")), both)
    first = named.groupBy("row").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    # both sides of each join below are written out, so that Spark can split a component that
    # holds many sets and a set that many documents share
    members = materialise(first.join(labels.withColumnRenamed("id", "row"), "row", "left").withColumn(
        "component", F.coalesce("component", "row")), "near-duplicates-members")
    smallest = materialise(members.groupBy("component").agg(
        F.min("first").alias("component_id"), F.sum("copies").alias("members")), "near-duplicates-smallest")
    grouped = materialise(members.join(smallest.where("members > 1"), "component").select("row", "component_id"),
                          "near-duplicates-components")
    return described.join(grouped, "row", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
        .alias("component_id"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each component, the one with the smallest doc_id, with all its columns.

    Rows without doc_id stay; of rows that repeat a doc_id, one stays.
    """
    components = near_duplicate_components(documents)
    kept = components.where("doc_id = component_id").select("doc_id").distinct()
    named = documents.where(F.col("doc_id").isNotNull())
    return named.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(
        documents.where(F.col("doc_id").isNull()))


def corpus_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document of the corpus."""
    return near_duplicate_components(read_table(spark, root, "documents"))

"""Token ids of a corpus as raw binary payloads with constant-time access by document.

The format is a Parquet table with one row per shard.  ``payload`` holds the ids of
consecutive documents as little-endian unsigned integers of ``width`` bytes, in ascending
doc_id order over all shards.  A minimal perfect hash (``level_sizes``, ``level_bits``)
gives each document of the shard a slot of ``slots``: a fingerprint of its key, the
position of its first id and its number of ids.  ``keys`` lists the documents in order.
Shards of one ``part`` follow each other; ``shard_start`` counts the part's ids before one.

Null texts are empty documents.  Null doc_ids come first.  Where a doc_id repeats, each
row is kept and has its own key, the doc_id with its occurrence number; a lookup by
doc_id gives the first.  An empty table gives files without shards.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcart.llm import perfect_hash
from hopcart.llm.tables import read_table, texts
from hopcart.llm.tokens import encoder, tokenizer_file
from hopcart.llm.wordhash import mix
from hopcart.session import work_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SHARD_TOKENS = 1 << 18  # a shard closes at the document that reaches it
_NULL_KEY = -(1 << 63)
_SLOT = np.dtype([("fingerprint", "<u4"), ("start", "<u8"), ("length", "<u8")])
_SCHEMA = ("part int, shard int, first_key bigint, last_key bigint, shard_start bigint, tokens bigint, width int,"
           " payload binary, keys binary, occurrences binary, level_sizes array<bigint>, level_bits binary, slots binary")


def _identity(keys: np.ndarray, occurrences: np.ndarray) -> np.ndarray:
    return mix(keys.astype(np.uint64)) + occurrences.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _shard(part: int, shard: int, start: int, width: int, docs: list[tuple[int, int, bytes]]) -> dict:
    keys, occurrences = (np.array([d[k] for d in docs], "<i8") for k in (0, 1))
    lengths = np.array([len(d[2]) // 4 for d in docs], np.int64)
    ids = np.frombuffer(b"".join(d[2] for d in docs), "<u4")
    identity = _identity(keys, occurrences)
    sizes, bits = perfect_hash.build(identity)
    slots = np.zeros(len(docs), _SLOT)
    at = perfect_hash.find(identity, sizes, bits)
    slots["fingerprint"][at] = perfect_hash.fingerprints(identity)
    slots["start"][at] = np.cumsum(lengths) - lengths
    slots["length"][at] = lengths
    return {"part": part, "shard": shard, "first_key": int(keys[0]), "last_key": int(keys[-1]), "shard_start": start,
            "tokens": len(ids), "width": width, "payload": ids.astype(f"<u{width}").tobytes(), "keys": keys.tobytes(),
            "occurrences": occurrences.tobytes(), "level_sizes": sizes, "level_bits": bits, "slots": slots.tobytes()}


def _write_shards(definition: str, end_id: int, schema: pa.Schema):
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(definition)
        width = 2 if max(known.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        part, shard, start, size, docs = TaskContext.get().partitionId(), 0, 0, 0, []
        last, occurrence = None, 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                key = _NULL_KEY if key is None else key
                occurrence = occurrence + 1 if key == last else 0
                last = key
                docs.append((key, occurrence, known.encode(text.as_py()) + end))
                size += len(docs[-1][2]) // 4
                if size >= SHARD_TOKENS:
                    yield pa.RecordBatch.from_pylist([_shard(part, shard, start, width, docs)], schema)
                    shard, start, size, docs = shard + 1, start + size, 0, []
        if docs:
            yield pa.RecordBatch.from_pylist([_shard(part, shard, start, width, docs)], schema)

    return write


def _arrow_schema() -> pa.Schema:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
    return pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in _SCHEMA.split(", ")])


def write_token_files(documents: DataFrame, path: str, definition: str, end_id: int = END_ID) -> None:
    """Encode every document, add ``end_id`` to each, and write them to a new folder ``path``."""
    ordered = texts(documents).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = ordered.mapInArrow(_write_shards(definition, end_id, _arrow_schema()), _SCHEMA)
    shards.write.option("compression", "zstd").parquet(path)


def _fetch(row: dict, keys: np.ndarray, occurrences: np.ndarray) -> Iterator[tuple[int, int, np.ndarray] | None]:
    """(position, number, ids) of each asked document of a shard through its index; None if it isn't there."""
    slots = np.frombuffer(row["slots"], _SLOT)
    ids = np.frombuffer(row["payload"], f"<u{row['width']}")
    identity = _identity(keys, occurrences)
    at = perfect_hash.find(identity, row["level_sizes"], row["level_bits"])
    there = (at >= 0) & (slots["fingerprint"][at] == perfect_hash.fingerprints(identity))
    for slot, ok in zip(slots[at], there, strict=True):
        start, length = int(slot["start"]), int(slot["length"])
        yield (start, length, ids[start: start + length]) if ok else None


def _digest(part_starts: dict[int, int]):
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, occurrences = (np.frombuffer(row[k], "<i8") for k in ("keys", "occurrences"))
                base, out = part_starts[row["part"]] + row["shard_start"], []
                for key, found in zip(keys.tolist(), _fetch(row, keys, occurrences), strict=True):
                    if found is None:
                        raise ValueError(f"the index of shard {row['part']}/{row['shard']} lacks document {key}")
                    out.append((None if key == _NULL_KEY else key, base + found[0], found[1],
                                zlib.crc32(found[2].astype("<u4"))))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    return digest


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids of all documents before it), n_tokens and
    the crc32 of its ids as unsigned 32-bit integers."""
    shards = spark.read.schema(_SCHEMA).parquet(path)
    starts, total = {}, 0  # one number per written part
    for part, tokens in sorted(map(tuple, shards.groupBy("part").agg(F.sum("tokens")).collect())):
        starts[part], total = total, total + tokens
    return shards.mapInArrow(_digest(starts), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """The ids of one document, or None: the key range picks the shard, its index the ids."""
    near = spark.read.schema(_SCHEMA).parquet(path).where(
        (F.col("first_key") <= doc_id) & (F.col("last_key") >= doc_id)).orderBy("part", "shard")
    for row in near.toLocalIterator():
        found = next(_fetch(row.asDict(), np.array([doc_id]), np.array([0])))
        if found:
            return found[2].tolist()
    return None


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files under the shared folder and read every document back."""
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer_file(TOKENIZER))
    return read_token_digests(spark, path)

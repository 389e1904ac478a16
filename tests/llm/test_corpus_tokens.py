"""Token ids, token files, packing and token totals, against the tokenizer itself."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hopcart.llm import packing, perfect_hash, token_files, token_rollups
from hopcart.llm.tokens import encoder, tokenizer_file

NAMES = ("byte_bpe_50k.json", "word_bpe_49k.json")
# Made up for the tests.
ROWS = [(5, "Hello  world", "en", "a"), (1, None, "en", None), (None, "no id", None, "a"), (3, "", "fr", "a"),
        (5, "again", "en", "a"), (2, "long " * 9000, "en", "a"), (7, "déjà vu", "fr", "b")]


def ids_of(name: str, text: str | None) -> list[int]:
    return encoder(tokenizer_file(name)).tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, "doc_id bigint, text string, lang string, source string")


@pytest.mark.parametrize("name", NAMES)
@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab Z'slé \n\t ­́ß1२,.-_|<>endoftxİΣ中😀", max_size=60))
def test_pieces_encode_as_the_whole_text(name, text):
    assert np.frombuffer(encoder(tokenizer_file(name)).encode(text), "<u4").tolist() == ids_of(name, text)


@given(st.sets(st.integers(0, 2**64 - 1), max_size=400))
def test_perfect_hash_is_minimal(keys):
    keys = np.array(sorted(keys), np.uint64)
    sizes, bits = perfect_hash.build(keys)
    assert sorted(perfect_hash.find(keys, sizes, bits).tolist()) == list(range(len(keys)))


def test_token_files_round_trip(spark, documents, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(documents, path, tokenizer_file(NAMES[0]))
    found = sorted(token_files.read_token_digests(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [None, 1, 2, 3, 5, 5, 7]
    assert [r["start"] for r in found] == [sum(x["n_tokens"] for x in found[:i]) for i in range(7)]
    assert sorted(r["ids_crc32"] for r in found) == sorted(crc([*ids_of(NAMES[0], t), 2]) for _, t, _, _ in ROWS)
    assert token_files.read_document(spark, path, 7) == [*ids_of(NAMES[0], "déjà vu"), 2]
    assert token_files.read_document(spark, path, 6) is None


def test_token_files_of_an_empty_table(spark, documents, tmp_path):
    path = str(tmp_path / "none")
    token_files.write_token_files(documents.limit(0), path, tokenizer_file(NAMES[0]))
    assert token_files.read_token_digests(spark, path).count() == 0


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 30), max_size=20))
def test_plan_places_every_piece_once_without_overlap(counts):
    used: dict[int, list[tuple[int, int]]] = {}
    placed = dict.fromkeys(counts, 0)
    for length, rank, number, first, offset in packing.plan_packs(counts, 64):
        assert rank == placed[length]
        placed[length] += number
        for sequence in range(first, first + number):
            used.setdefault(sequence, []).append((offset, length))
    assert placed == counts and sorted(used) == list(range(len(used)))
    for pieces in used.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64


def test_packed_pieces_make_up_their_documents(documents):
    pieces = packing.pack_documents(documents, tokenizer_file(NAMES[1])).collect()
    expected = []
    for doc_id, text, _, _ in ROWS:
        ids = [*ids_of(NAMES[1], text), 2]
        expected += [(doc_id, k, crc(ids[k: k + 4096]), len(ids)) for k in range(0, len(ids), 4096)]
    assert sorted(((r["doc_id"], r["start"], r["ids_crc32"], r["doc_tokens"]) for r in pieces), key=str) == sorted(expected, key=str)
    assert packing.pack_documents(documents.limit(0), tokenizer_file(NAMES[1])).count() == 0


def test_totals_follow_inserts_revisions_and_deletes(spark, tmp_path):
    store, definition = str(tmp_path / "totals"), tokenizer_file(NAMES[1])

    def commit(batch: int, rows: list[tuple]) -> dict:
        changes = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, change string")
        token_rollups.commit_batch(changes, store, batch, definition, "v1")
        return {(r["source"], r["lang"]): (r["documents"], r["tokens"])
                for r in token_rollups.token_totals(spark, store).collect()}

    assert token_rollups.token_totals(spark, store).count() == 0
    first = [(1, "the cat", "en", "a", "upsert"), (2, "the", "en", "a", "upsert"), (2, "the", "en", "a", "upsert"),
             (3, None, None, "b", "upsert"), (None, "the", "en", "a", "upsert")]
    assert commit(1, first) == {("a", "en"): (3, 4), ("b", None): (1, 0)}
    second = [(1, "the cat the cat", "en", "c", "upsert"), (2, None, None, None, "delete"), (9, None, None, None, "delete")]
    after = {("a", "en"): (1, 1), ("b", None): (1, 0), ("c", "en"): (1, 4)}
    assert commit(2, second) == after
    assert commit(2, second) == after  # committing a batch again changes nothing
    assert commit(3, [(2, "the the", "en", "a", "upsert")]) == after | {("a", "en"): (2, 3)}

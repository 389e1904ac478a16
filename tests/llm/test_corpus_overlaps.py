"""Near-duplicates, decontamination, page text and licence notices, against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hopcart.llm import decontamination, license_scan, main_text, near_duplicates


def shingle_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i: i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def components(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets, label = {i: shingle_set(t) for i, t in rows}, {i: i for i, _ in rows}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


def edited_texts(seed: int) -> list[tuple[int, str | None]]:
    """Texts with copies edited to every degree, so that similarities lie on both sides of the limit."""
    rng, rows = random.Random(seed), [None, "", " \n", "One two", "one TWO", "one two three four five", "Ünö", "Ü nö"]
    shared = [f"s{i}" for i in range(30)]
    for size in (6, 12, 40, 150):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for _ in range(22):
            copy = [w if rng.random() > 0.03 else f"x{rng.randrange(99)}" for w in base]
            rows.append(" ".join(copy[: rng.randrange(size * 3 // 4, size + 1)]))
        rows += [" ".join(base)] * 3
        rows.append(" ".join(shared + base[: size // 3]))
    return list(enumerate(rows))


@pytest.mark.parametrize("seed, block", [(1, 256), (2, 5)])
def test_components_equal_brute_force(spark, monkeypatch, seed, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block)
    rows = edited_texts(seed)
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    found = near_duplicates.near_duplicate_components(documents).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == components(rows)


def test_near_duplicates_of_odd_rows(spark):
    schema = "doc_id bigint, text string, row string, hubs int"
    rows = [(None, "a b c d e f", None, 1), (None, "a b c d e f", None, 2), (4, "a b c d e f", "r", 3), (4, "a b c d e f", "r", 3),
            (2, "a b c d e f", None, 4), (7, None, None, 5), (8, None, None, 6)]
    documents = spark.createDataFrame(rows, schema)
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r["hubs"] for r in kept.collect()) == [1, 2, 4, 5, 6]
    assert near_duplicates.drop_near_duplicates(documents.limit(0)).count() == 0


def test_tiles_catch_reordered_passages():
    item, other = np.arange(40, dtype=np.uint64), np.arange(900, 960, dtype=np.uint64)
    moved = np.concatenate([other[:20], item[25:], other[20:40], item[:25], other[40:]])
    assert decontamination.tile(item, moved) == [(0, 55, 25), (25, 20, 15)]
    assert decontamination.tile(item, np.concatenate([item[:4], other, item[4:8]])) == []
    assert decontamination.tile(item[:6], np.tile(item[:6], 3)) == [(0, 0, 6)]


def slow_tiles(item: list[int], document: list[int], least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling by trying every pair of places at every length."""
    tiles, a, b = [], set(), set()
    for size in range(len(item), least - 1, -1):
        for i in range(len(item) - size + 1):
            for j in range(len(document) - size + 1):
                ours, theirs = set(range(i, i + size)), set(range(j, j + size))
                if item[i: i + size] == document[j: j + size] and not ours & a and not theirs & b:
                    tiles.append((i, j, size))
                    a, b = a | ours, b | theirs
    return tiles


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_tiles_equal_brute_force(letters):
    rng = random.Random(letters)
    for _ in range(60):
        item = [rng.randrange(letters) for _ in range(rng.randrange(2, 16))]
        document = [rng.randrange(letters) for _ in range(rng.randrange(0, 25))]
        least = rng.randrange(1, 4)
        found = decontamination.tile(np.array(item, np.uint64), np.array(document, np.uint64), least)
        assert found == slow_tiles(item, document, min(least, len(item)))


def test_one_word_repeated_is_tiled_at_once():
    item, document = np.full(20_000, 7, np.uint64), np.full(1_000_000, 7, np.uint64)
    assert decontamination.tile(item, document) == [(0, 0, 20_000)]
    assert [t[2] for t in decontamination.tile(document, item)] == [20_000]


def test_items_with_too_few_seeds_are_not_tiled():
    item = np.arange(40, dtype=np.uint64)
    assert decontamination.tile(item, item[:12], needed=12) == [(0, 0, 12)]
    assert decontamination.tile(item, item[:12], needed=13) == []


def test_contaminated_documents_and_clean_ones(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    turned = " ".join(f"p{i}" for i in [*range(15, 30), *range(15)])
    rows = [(1, f"Intro. {passage.upper()}! End", 0), (2, turned, 0), (3, "p1 p2 p3 p4 p5 and no more", 0), (4, None, 0), (5, "", 0),
            (6, "Say Hello, World now", 0), (None, passage, 0), (1, f"Intro. {passage.upper()}! End", 0)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, item_id int")
    items = spark.createDataFrame([(10, passage), (11, None), (12, "hello world"), (None, "")], "item_id bigint, text string")
    found = decontamination.contaminated(documents, items).collect()
    assert sorted(((r["doc_id"], r["item_id"]) for r in found), key=str) == [(1, 10), (1, 10), (2, 10), (6, 12), (None, 10)]
    clean = decontamination.drop_contaminated(documents, items)
    assert clean.columns == documents.columns and sorted(r["doc_id"] for r in clean.collect()) == [3, 4, 5]
    assert decontamination.drop_contaminated(documents, items.limit(0)).count() == len(rows)
    assert decontamination.contaminated(documents, items.limit(0)).count() == 0


def test_item_blocks_hold_every_item(spark):
    items = spark.createDataFrame([(i, f"a{i} b c d e f") for i in range(10)], "item_id bigint, text string")
    assert sorted(i for block in decontamination.item_blocks(items, 30) for i in block.ids) == list(range(10))


PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav>Menu</nav><div class="ad">Buy</div>
<article><h1>Title &amp; more</h1><p><b>First
 line<br>goes on</p><div class="comments"><p>Nice!</p></div><aside>Side</aside><p>Last</article><footer>End</footer>"""


def test_article_elements_decide(spark):
    rows = [(1, "http://a.b/1", PAGE, 0), (2, None, None, 0), (3, "x", "", 0), (4, "y", "<p>open <i>text", 0), (None, None, PAGE, 0)]
    found = main_text.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, host int")).collect()
    article = "Title & more\n\nFirst line goes on\n\nLast"
    assert {(r["page_id"], r["text"], r["n_chars"]) for r in found} == {
        (1, article, len(article)), (2, "", 0), (3, "", 0), (4, "open text", 9), (None, article, len(article))}


ARTICLE = ("<article><p>We <span class='share'>share</span> it</p><section class='notice-period'><p>One <button>x</button>month"
           "<script>1</script> ahead</p></section><div class='ad-box'>Buy</div></article>")


@pytest.mark.parametrize("page", [
    "<div class='page has sidebar'>{}</div>", "<div class='with-sidebar'>{}</div>", "<form><div class='content'>{}</div></form>",
    "<div class='page comments-open'>{}</div>", "<div id='comments'><article>By a reader</article></div>{}",
    "<div class='sidebar'><p>Side</p></div>{}<div class='site-footer'>End</div>"])
def test_what_stands_around_an_article_does_not_hide_it(page):
    assert main_text.page_blocks(page.format(ARTICLE)) == [("We share it", True), ("One month ahead", True)]


def test_long_names_are_read_fast():
    assert main_text.page_blocks(f"<div class='{'a_' * 5000}'><p>text</p></div>") == [("text", False)]


def test_repeated_runs_of_a_host_go(spark):
    notice = "<div>all rights of this site are reserved by us</div>"
    rows = [(i, f"http://h.org/{i}", f"<p>own words number {i} of page {i * 7}</p>{notice}") for i in range(6)]
    rows.append((8, "http://h.org/8", f"<p>short</p>{notice.replace('us<', 'us since 1950<')}"))
    rows.append((9, "http://other.org/", f"<p>alone</p>{notice}"))
    found = {r["page_id"]: r["text"] for r in main_text.main_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found[3] == "own words number 3 of page 21"
    assert found[8] == "short\n\nsince 1950"
    assert found[9] == "alone\n\nall rights of this site are reserved by us"


def test_repeats_are_counted_over_all_pages_of_a_host(spark, monkeypatch):
    monkeypatch.setattr(main_text, "GROUP_PAGES", 1)
    notice = "all rights of this site are reserved by us"
    rows = [(i, f"http://h.org/{i}", f"<p>own words number {i} of page {i * 7}</p><div>{notice}</div>") for i in range(6)]
    found = main_text.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"own words number {i} of page {i * 7}" for i in range(6)}


def test_what_stands_around_articles_shows_what_a_host_repeats(spark):
    notice = "all rights of this site are reserved by us"
    rows = [(i, f"http://h.org/{i}", f"<article>{notice}</article><footer>{notice}</footer>") for i in range(3)]
    rows += [(5, "http://h.org/5", f"<p>own words</p><div>{notice}</div>"), (6, "http://other.org", f"<div>{notice}</div>")]
    found = main_text.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {0: notice, 1: notice, 2: notice, 5: "own words", 6: notice}


def test_suffix_array_sorts_suffixes():
    tokens = np.random.default_rng(4).integers(0, 3, 200)
    assert main_text.suffix_array(tokens).tolist() == sorted(range(200), key=lambda i: tokens[i:].tolist())


def test_patience_alignment():
    assert license_scan.align(list("abcde"), list("abXde")) == [(0, 0), (1, 1), (3, 3), (4, 4)]
    assert license_scan.align(list("xaby"), list("aqb")) == [(1, 0), (2, 2)]
    assert license_scan.align([], ["a"]) == []


def test_licence_notices(spark):
    text = "Intro\nLICENSED under the Apache\nLicence, version 2.0 - text. Released under the MIT License."
    rows = [(1, text, "x"), (2, None, "x"), (3, "the license of things", "x"), (None, "Licensed under CC BY-NC 4.0.", "x")]
    found = license_scan.scan(spark.createDataFrame(rows, "doc_id bigint, text string, license string")).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(1, "Apache-2.0"), (1, "MIT"), (None, "CC-BY-NC-4.0")}
    mit = next(r for r in found if r["license"] == "MIT")
    assert text[mit["begin"]: mit["end"]] == "Released under the MIT License"


def test_hashes_tell_words_apart():
    from hopcart.llm.wordhash import hash_words

    (_, _, words, rows), = hash_words(pa.array(["ab ba a\tb", None, "AB"]), lower=True)
    assert rows.tolist() == [0, 0, 0, 0, 2] and words[0] == words[4] and len(set(words.tolist())) == 4


def test_pipeline_keeps_columns_and_packs(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf001)
        assert after.columns == docs.columns and 0 < after.count() <= docs.count(), name
    assert corpus_pipeline.run(spark, sf001).select("doc_id").distinct().count() > 0


def test_every_kind_of_licence_line_is_found(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    lines = documents.select(F.explode(F.split("text", "\n")).alias("text")).where(
        F.col("text").rlike("(?i)licen[sc]e|rights reserved|copyright|©")).distinct()
    kinds = lines.select(F.xxhash64("text").alias("doc_id"), "text")
    assert kinds.count() >= 5
    assert kinds.join(license_scan.scan(kinds), "doc_id", "left_anti").collect() == []


def test_reserved_rights_and_copyright_notices():
    find = license_scan.LicenceMatcher().find
    assert [f[0] for f in find("Copyright © 2020 Some Press. ALL RIGHTS\nRESERVED")] == ["Copyright", "All-Rights-Reserved"]
    assert find("All the rights of copyright holders") == []


@pytest.mark.parametrize("text, names", [
    ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", ["LGPL-3.0"]),
    ("This work is licensed under the GNU General Public License, version 7.", []),
    ("Licensed under CC BY-ND 4.0. Licensed under CC BY 4.0.", ["CC-BY-ND-4.0", "CC-BY-4.0"]),
    ("Licensed under CC BY-NC-SA 3.0.", ["CC-BY-NC-SA-3.0"]),
    ("Licensed under the Apache Licence v2", ["Apache-2.0"]),
    ("Licensed under the Apache License 2.0", ["Apache-2.0"]),
    ("GNU GPL v3", ["GPL-3.0"]),
    ("under GPLv2, not the LGPL v2.1", ["GPL-2.0", "LGPL-2.1"]),
    ("BSD 3-Clause License", ["BSD-3-Clause"]),
    ("Creative Commons Attribution 4.0", ["CC-BY-4.0"]),
    ("Creative Commons Attribution-ShareAlike 3.0 Unported", ["CC-BY-SA-3.0"]),
    ("# SPDX-License-Identifier: MIT", ["MIT"]),
    ("// SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0"]),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted,"
     " provided that the above copyright notice and this permission notice appear in all copies.", ["ISC"]),
    ("Permission to use, copy, modify or sell this car is refused. A new version 3 of GPL is out.", []),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public"
     " License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later"
     " version.", ["GPL-2.0"]),
    ("Copyright 2019 A. Writer, © 2021 B. Writer", ["Copyright", "Copyright"]),
])
def test_licences_are_told_apart(text, names):
    assert [f[0] for f in license_scan.LicenceMatcher().find(text)] == names


def test_large_groups_of_near_copies_do_not_meet_pair_by_pair(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 20)
    cells = []
    around = near_duplicates._around_centres
    monkeypatch.setattr(near_duplicates, "_around_centres", lambda *a: cells.append(around(*a)) or cells[-1])
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*base, f"own{i}"])) for i in range(400)]
    found = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["component_id"] for r in found} == {0}
    near, others = cells[0]
    assert near.count() >= 399 and others.count() == 0

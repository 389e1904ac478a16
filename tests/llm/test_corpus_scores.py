"""Toxicity, line-based quality and quality rules, on small made-up texts and on held-out labels."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hopcart.llm import quality, quality_rules, toxicity

DOCUMENTS = "doc_id bigint, text string, label string, rows string, statistics string"
# Made up for the tests: null, empty and blank texts, repeated rows, columns named like internal ones.
ODD = [(1, None, None, "a", None), (2, "", "x", None, None), (None, "some words here", None, None, "s"),
       (3, " \n\t ", None, None, None), (4, "w " * 30_000, None, None, None), (4, "w " * 30_000, None, None, None)]


@pytest.fixture(scope="module")
def odd_documents(spark):
    return spark.createDataFrame(ODD, DOCUMENTS)


@pytest.fixture(scope="module")
def no_labels(spark):
    return spark.createDataFrame([], "doc_id bigint, quality int, toxic int")


def test_folding_undoes_disguises():
    assert toxicity.fold_text("ІD1OT, m0r​on!").split() == ["idiot", "moron"]


def test_toxicity_of_single_texts():
    matcher = toxicity.build_matcher(dict.fromkeys(toxicity.GENERAL_STEMS, toxicity.GENERAL_WEIGHT))
    assert toxicity.score_text("What an 1d10t he is", matcher) >= toxicity.THRESHOLD
    assert toxicity.score_text("Put it in the trash can, please", matcher) == 0
    assert toxicity.score_text("put " * 5000 + "moron", matcher) >= toxicity.THRESHOLD
    assert toxicity.score_text("You clown " * 3, matcher) > toxicity.score_text("You clown", matcher)
    assert toxicity.score_text("", matcher) == 0
    assert toxicity.score_text("A flame retardant fabric", matcher) == 0
    assert toxicity.score_text("word " * 400_000 + "trash", matcher) < toxicity.THRESHOLD


def test_labels_overrule_the_general_list(spark):
    texts = ["take out the trash"] * 30 + ["what a moron"] * 12 + ["plain words"] * 60
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = documents.select("doc_id", F.col("text").contains("moron").cast("int").alias("toxic"))
    matcher = toxicity.build_matcher(toxicity.fit_lexicon(documents, labels))
    assert [toxicity.score_text(t, matcher) >= toxicity.THRESHOLD for t in ("trash", "moron", "idiot")] == [False, True, True]


def test_stems_are_learned_from_labels():
    rng = np.random.default_rng(1)
    plain = [" ".join(f"w{x:x}" for x in rng.integers(0, 900, 40)) for _ in range(300)]
    found = toxicity.learn_stems([(t + (" grumphel" if i % 5 == 0 else ""), int(i % 5 == 0)) for i, t in enumerate(plain)])
    assert set(found) == {"grumphel"}


def test_stems_count_though_others_explain_their_documents():
    toxic = ["grumphel" + " snarvick" * (i < 20) + " quobbet" * (i < 3) + " drimmow" * (i < 3) for i in range(60)]
    matcher = toxicity.build_matcher(toxicity.learn_stems([(t, 1) for t in toxic] + [("plain words", 0)] * 240))
    flagged = [toxicity.score_text(t, matcher) >= toxicity.THRESHOLD
               for t in ("a snarvick", "a quobbet", "a quobbet and drimmow", "plain words")]
    assert flagged == [True, False, True, False]


def test_odd_rows_are_scored(spark, odd_documents, no_labels):
    lexicon = toxicity.fit_lexicon(odd_documents, no_labels)
    assert lexicon == dict.fromkeys(toxicity.GENERAL_STEMS, toxicity.GENERAL_WEIGHT)
    assert [r["score"] for r in toxicity.score_toxicity(odd_documents, lexicon).collect()] == [0.0] * 6
    model = quality.fit_quality(odd_documents, no_labels)
    scores = Counter(r["score"] for r in quality.score_quality(odd_documents, model).collect())
    assert scores == {0.0: 2, 0.5: 4}
    assert quality.keep_good(odd_documents, model).columns == odd_documents.columns
    assert quality.keep_good(odd_documents.limit(0), model).count() == 0


@pytest.mark.parametrize("score, label", [(quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_held_out_labels(spark, sf001, score, label):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held = score(spark, sf001).where("held_out").join(labels, "doc_id")
    assert held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > 0.9


def test_toxic_documents_are_found_and_others_left_alone(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    held = toxicity.toxicity_scores(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    found = {r["toxic"]: r["share"] for r in held.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert found[1] > 0.9 and found[0] < 0.02


def test_messages_give_exact_marginals():
    rng = np.random.default_rng(3)
    model = quality.QualityModel(np.array([1.0]), 0.4, (1.0, 0.0))
    x = rng.normal(size=(6, 1))
    total, good = 0.0, np.zeros(6)
    for k in range(64):
        signs = np.array([1 if k >> i & 1 else -1 for i in range(6)])
        weight = np.exp(np.sum(signs * x[:, 0] / 2) + 0.4 * np.sum(signs[1:] * signs[:-1]))
        total, good = total + weight, good + weight * (signs == 1)
    assert np.allclose(model.good_lines(x, np.zeros(6, int)), good / total)


def test_lines_are_measured_per_text():
    _, length, of = quality.measure_lines(pa.array(["ab\n\ncd e", "", "f"]))
    assert length.tolist() == [2, 4, 1] and of.tolist() == [0, 0, 2]


def counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i: i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="ab \n\té😀# ", max_size=40), min_size=30, max_size=30))
def test_statistics_match_plain_python(spark, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    found = rows.select("doc_id", quality_rules.text_statistics(F.col("text")).alias("s")).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r["doc_id"]: tuple(r["s"][n] for n in names) for r in found} == {i: counts(t) for i, t in enumerate(texts)}


def test_rules_are_learned_and_keep_their_distance():
    rng = np.random.default_rng(2)
    x = np.c_[rng.uniform(0, 1, 600), rng.uniform(0, 1, 600)]
    x = x[np.abs(x[:, 0] - 0.8) > 0.05]
    rules = quality_rules.learn_rules(x, x[:, 0] > 0.8, ["a", "b"])
    assert len(rules) == 1 and rules[0][0][:2] == ("a", ">") and 0.75 <= rules[0][0][2] <= 0.85
    assert quality_rules.learn_rules(x, np.zeros(len(x), bool), ["a", "b"]) == []


def test_rules_on_odd_rows(spark, odd_documents, no_labels):
    assert quality_rules.fit_rules(odd_documents, no_labels) == []
    text = " ".join(f"word{i}" for i in range(60))
    more = odd_documents.union(spark.createDataFrame([(9, text, None, None, None), (10, text + " #" * 60, None, None, None)], DOCUMENTS))
    kept = quality_rules.keep_by_rules(more, [[("symbols_per_word", ">", 0.2)]])
    assert kept.columns == more.columns and [r["doc_id"] for r in kept.collect()] == [9]

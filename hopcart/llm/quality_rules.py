"""Quality rules: fixed limits on text statistics, then a learned list of readable rejections.

All statistics of a text come from built-in column functions over the row alone, so rows are
never shuffled.  The list is learned by sequential covering on the statistics of a bounded
labelled sample: each rule is a conjunction of thresholds, grown on two thirds of the sample
while it becomes purer, pruned on the rest, and kept if it is precise there; documents it
covers are put aside before the next rule is sought.  A document is rejected by the first
rule that holds, in the order learned.

Words are runs of characters other than 0x20 and 0x09-0x0D.  Null and empty texts have no
words and fail the fixed limits.  Rows are judged one by one, so repeated rows and null or
repeated doc_ids keep their own verdicts.  Without labels of both kinds only the fixed
limits apply.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcart.llm.samples import labelled_sample
from hopcart.llm.tables import read_table

TRAINING_ROWS = 8000
LEAST_WORDS = 50
REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
_SPACE = " \t\n\x0b\f\r"
_REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_PRECISION = 0.9

Rule = list[tuple[str, str, float]]  # conditions (measure, "<=" or ">", threshold), all of which must hold


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` names it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def _count(text: Column, characters: str) -> Column:
    # one replacement per character: a search that rarely hits is far quicker than a table look-up per character
    bare = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), characters, text)
    return F.char_length(text) - F.char_length(bare)


def _word_counts(words: Column) -> Column:
    """The number of words, and of those inside a window of three that the text holds at least twice."""

    def covered(windows: Column) -> Column:
        # equal windows are neighbours once sorted
        def repeated(ordered: Column) -> Column:
            same = F.filter(ordered, lambda x, j: F.get(ordered, j - 1)["h"].eqNullSafe(x["h"])
                            | F.get(ordered, j + 1)["h"].eqNullSafe(x["h"]))
            return F.size(F.array_distinct(F.flatten(F.transform(
                same, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            _let(F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), repeated))

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                           lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    return _let(words, lambda w: F.struct(
        F.size(w).alias("all"), F.when(F.size(w) < 3, 0).otherwise(_let(windows(w), covered)).alias("repeated")))


def text_statistics(text: Column) -> Column:
    """Counts of a text as a struct; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    found = {
        "word_chars": F.char_length(text) - _count(text, _SPACE),
        "n_symbols": _count(text, SYMBOLS),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_marks": _count(text, ".,;:?!"),
        "n_lines": _count(text, "\n") + 1,
    }
    return _let(_word_counts(words), lambda counts: F.struct(*(
        column.cast("bigint").alias(name) for name, column in
        ({"n_words": counts["all"], "n_repeat_words": counts["repeated"]} | found).items())))


def measures(statistics: Callable[[str], Column]) -> dict[str, Column]:
    """The rates that rules compare, from a function that gives a statistic by name."""
    words = F.greatest(statistics("n_words"), F.lit(1))
    return {
        "symbols_per_word": statistics("n_symbols") / words,
        "repeated_share": statistics("n_repeat_words") / words,
        "repeated_lines": statistics("n_dup_lines") / statistics("n_lines"),
        "marks_per_word": statistics("n_marks") / words,
        "word_length": statistics("word_chars") / words,
        "words_per_line": statistics("n_words") / statistics("n_lines"),
    }


def _holds(rule: list[tuple[int, str, float]], x: np.ndarray) -> np.ndarray:
    return reduce(np.logical_and, ((x[:, k] > at) if sign == ">" else (x[:, k] <= at) for k, sign, at in rule),
                  np.ones(len(x), bool))


def _grow(x: np.ndarray, bad: np.ndarray) -> list[tuple[int, str, float]]:
    """Conditions added one at a time, each the one with the greatest information gain."""
    rule, inside = [], np.ones(len(x), bool)
    while bad[inside].any() and not bad[inside].all() and len(rule) < 4:
        p0 = bad[inside].mean()
        best = (0.0, None)
        for k in range(x.shape[1]):
            values = x[inside, k]
            steps = np.unique(np.quantile(values, np.linspace(0, 1, 61)))
            for at in (steps[1:] + steps[:-1]) / 2:  # half-way, so that a rule keeps its distance from both sides
                for sign, held in ((">", values > at), ("<=", values <= at)):
                    hits = np.count_nonzero(bad[inside] & held)
                    if hits:
                        gain = hits * (np.log2(hits / np.count_nonzero(held)) - np.log2(p0))
                        best = max(best, (gain, (k, sign, float(at))), key=lambda g: g[0])
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= _holds([best[1]], x)
    return rule


def learn_rules(x: np.ndarray, bad: np.ndarray, names: list[str]) -> list[Rule]:
    """An ordered list of rejections from measures (one row per document) and their labels."""
    growing = np.arange(len(x)) % 3 != 2
    rules, left = [], np.ones(len(x), bool)
    least = max(3, len(x) // 1000)

    def worth(rule: list[tuple[int, str, float]]) -> float:
        held = _holds(rule, x[~growing & left])
        hits = np.count_nonzero(bad[~growing & left] & held)
        return (2 * hits - np.count_nonzero(held)) / max(np.count_nonzero(held), 1) if rule else -1.0

    while np.count_nonzero(bad & left) >= least:
        rule = _grow(x[growing & left], bad[growing & left])
        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        held = _holds(rule, x) & left
        if not rule or np.count_nonzero(held & bad) < max(least, _PRECISION * np.count_nonzero(held)):
            break
        rules.append([(names[k], sign, at) for k, sign, at in rule])
        left &= ~held
    return rules


def fit_rules(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> list[Rule]:
    """Rejections learned from at most ``rows`` documents whose ``quality`` label is known."""
    def rates(counts: Column) -> Column:
        return F.struct(_fails(counts.getField).alias("failed"), *(c.alias(n) for n, c in measures(counts.getField).items()))

    sample = labelled_sample(documents, labels, "quality", rows)
    found = sample.select("label", _let(text_statistics(F.col("text")), rates).alias("rates")).collect()
    names = found[0]["rates"].__fields__[1:] if found else []
    table = np.array(sorted((r["label"], *r["rates"][1:]) for r in found if not r["rates"]["failed"]), float)
    if not len(table):
        return []
    table = table[np.random.default_rng(5).permutation(len(table))]
    return learn_rules(table[:, 1:], table[:, 0] == 0, names)


def _fails(statistics: Callable[[str], Column]) -> Column:
    """The fixed limits: too few words, or most of them in repeated windows."""
    return (statistics("n_words") < LEAST_WORDS) | (
        100 * statistics("n_repeat_words") > REPEATED_PERCENT * statistics("n_words"))


def first_rule(rules: list[Rule], statistics: Callable[[str], Column]) -> Column:
    """Number of the first rule that holds, from 1, as one conditional expression; null if none does."""
    rates = measures(statistics)
    chosen = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        held = reduce(lambda a, b: a & b, (rates[m] > at if sign == ">" else rates[m] <= at for m, sign, at in rule))
        chosen = F.when(held, number).otherwise(chosen)
    return chosen


def verdict(text: Column, rules: list[Rule]) -> Column:
    """The structs ``statistics`` and ``verdict`` (base_failed, rule, kept) of a text.

    One expression, so that a filter on it computes the statistics once.
    """

    def judge(counts: Column) -> Column:
        failed, rule = _fails(counts.getField), first_rule(rules, counts.getField)
        return F.struct(counts.alias("statistics"), F.struct(
            failed.alias("base_failed"), rule.alias("rule"), (~failed & rule.isNull()).alias("kept")).alias("verdict"))

    return _let(text_statistics(text), judge)


def keep_by_rules(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that no limit or rule rejects, with all their columns."""
    return documents.where(verdict(documents["text"], rules)["verdict"]["kept"])


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document of the corpus."""
    documents = read_table(spark, root, "documents")
    rules = fit_rules(documents, read_table(spark, root, "labels"))
    judged = documents.select("doc_id", verdict(documents["text"], rules).alias("judged"))
    return judged.select("doc_id", *(f"judged.statistics.{name}" for name in _REPORTED), "judged.verdict.*").select(
        "doc_id", *_REPORTED, "base_failed", "kept", "rule")

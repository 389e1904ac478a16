"""Toxicity scores from a weighted lexicon matched over whole texts.

Texts are folded first: lower case, look-alike letters of other scripts and digits used
as letters become the letters they stand for, punctuation becomes a space.  One
Aho-Corasick automaton then finds every lexicon stem at the start of a word and every
exception phrase, inside which stems do not count.  The weights found are summed, one stem
a word and each stem at most three times, and damped by the text's length.

The lexicon joins a short general list with stems learned from a bounded sample of
labelled documents: every word that tells toxic documents from others, and word beginnings
chosen one by one as long as they explain toxic documents that no earlier stem explains.
A stem seen in few toxic documents weighs so little that it takes several to flag a text.
Labels overrule the general list: a word of it that labelled documents use counts as they show.

Null and empty texts score 0.  Rows are scored one by one, so repeated rows and repeated
or null doc_ids each keep their own score; without labels the general list is used alone.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcart.llm.samples import fold, labelled_sample
from hopcart.llm.tables import read_table, texts

TRAINING_ROWS = 6000
THRESHOLD = 0.3
GENERAL_WEIGHT = 2.5
LONG_TEXT = 500_000  # letters from which the share of toxic words decides, no longer their number
# Insults that count unless labelled documents show otherwise.
GENERAL_STEMS = ("idiot", "moron", "stupid", "imbecile", "dumbass", "loser", "pathetic", "worthless", "disgusting",
                 "scum", "trash", "clown", "bastard", "asshole", "bitch", "retard")
# Harmless phrases that hold one of these words.
EXCEPTIONS = ("trash can", "trash bag", "trash collection", "clown fish", "clownfish", "rodeo clown", "idiot proof",
              "pond scum", "soap scum", "retardant")
_SHORTEST, _LONGEST = 3, 12  # letters of a learned stem
_ENOUGH = 5  # labelled documents that settle what a word of the general list means
_CAUTION = 0.9  # taken off the log odds that a document with the stem is toxic

# Letters of other scripts that look like Latin ones, and digits and signs used as letters.
_LOOK_ALIKES = dict(zip("аеорсухіјѕԁһӏɡαεοριτυνκ", "aeopcyxijsdhlgaeopituvk", strict=True))
_SUBSTITUTES = dict(zip("0134578@$", "oieastbas", strict=True))


def _fold_table() -> dict[int, str | None]:
    table: dict[int, str | None] = {c: " " for c in (*range(33), *range(33, 48), *range(58, 65), *range(91, 97),
                                                      *range(123, 127), 0xA0, *range(0x2010, 0x2028), 0x3000)}
    table |= {0xFF01 + k: chr(0x21 + k) for k in range(94)}  # full-width forms
    table |= {ord(k): v for k, v in (_LOOK_ALIKES | _SUBSTITUTES).items()}
    return table | dict.fromkeys((0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF))  # invisible characters


_FOLDING = _fold_table()


def fold_text(text: str) -> str:
    """The text as the lexicon sees it, words parted by spaces, with a space at both ends."""
    return f" {text.lower().translate(_FOLDING)} "


def _without_copies(documents: Iterable[frozenset[str]]) -> list[frozenset[str]]:
    """One of each group of near copies, whose chance words would else look telling; short texts all stay."""
    kept, by_word = [], {}
    for words in documents:
        longest = heapq.nlargest(5, words, key=lambda w: (len(w), w)) if len(words) >= 20 else ()
        if any(len(words & other) >= 0.7 * len(words | other) for w in longest for other in by_word.get(w, ())):
            continue
        kept.append(words)
        for w in longest:
            by_word.setdefault(w, []).append(words)
    return kept


def learn_stems(documents: Iterable[tuple[str, int]]) -> dict[str, float]:
    """Stems with their weights from (text, 1 if toxic else 0).

    General stems that the documents show to be harmless have the weight 0.
    """
    toxic, others = [], []
    for text, label in documents:
        (toxic if label else others).append(frozenset(w[:_LONGEST] for w in fold_text(text).split()))
    toxic = _without_copies(toxic)
    least = max(2, len(toxic) // 200)

    def stems(words: frozenset[str]) -> set[str]:
        return {w[:k] for w in words for k in range(_SHORTEST, len(w) + 1)}

    found = [stems(words) for words in toxic]
    in_toxic = {s: n for s, n in Counter(s for doc in found for s in doc).items() if n >= least}
    in_others = Counter(s for words in others for s in stems(words) if s in in_toxic or s in GENERAL_STEMS)

    def weight(stem: str) -> float:
        return math.log((in_toxic[stem] + 0.5) / (in_others[stem] + 1)) - _CAUTION

    def contrast(stem: str) -> float:
        return math.log((in_toxic[stem] + 0.5) / (len(toxic) + 1)) - math.log(
            (in_others[stem] + 0.5) / (len(others) + 1))

    holders: dict[str, set[int]] = {s: set() for s in in_toxic
                                    if in_toxic[s] >= 4 * in_others[s] and contrast(s) > 2 and weight(s) > 0}
    for i, doc in enumerate(found):
        for s in doc & holders.keys():
            holders[s].add(i)
    whole = Counter(w for words in toxic for w in words)
    chosen = {s: weight(s) for s in holders if whole[s] >= max(3, least, 6 * in_others[s])}
    explained = set().union(*(holders[s] for s in chosen))
    queue = [(in_others[s] - len(held - explained), -len(s), s) for s, held in holders.items() if s not in chosen]
    heapq.heapify(queue)
    while queue:
        _, size, stem = heapq.heappop(queue)
        gain = len(holders[stem] - explained) - in_others[stem]
        if gain < least:
            continue
        if queue and (-gain, size, stem) > queue[0]:
            heapq.heappush(queue, (-gain, size, stem))
            continue
        chosen[stem] = weight(stem)
        explained |= holders[stem]
    for stem in set(GENERAL_STEMS) - chosen.keys():
        insults = sum(stem in doc for doc in found)
        if insults + in_others[stem] >= _ENOUGH:
            chosen[stem] = max(math.log((insults + 0.5) / (in_others[stem] + 1)) - _CAUTION, 0.0)
    return chosen


def _learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((t.as_py(), y.as_py()) for b in batches for t, y in zip(b.column("text"), b.column("label"), strict=True))
    learned = learn_stems(rows)
    yield pa.RecordBatch.from_arrays([pa.array(list(learned), pa.string()), pa.array(learned.values(), pa.float64())],
                                     ["stem", "weight"])


def fit_lexicon(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> dict[str, float]:
    """The general list and the stems learned from at most ``rows`` documents whose ``toxic`` label is known."""
    sample = labelled_sample(documents, labels, "toxic", rows).repartition(1)
    learned = {r["stem"]: r["weight"] for r in sample.mapInArrow(_learn, "stem string, weight double").collect()}
    lexicon = dict.fromkeys(GENERAL_STEMS, GENERAL_WEIGHT) | learned
    return {stem: weight for stem, weight in lexicon.items() if weight > 0}


def build_matcher(lexicon: dict[str, float], exceptions: Iterable[str] = EXCEPTIONS) -> ahocorasick.Automaton:
    matcher = ahocorasick.Automaton()
    for stem, weight in lexicon.items():
        matcher.add_word(f" {stem}", (stem, weight))
    for phrase in exceptions:
        matcher.add_word(folded := f" {' '.join(fold_text(phrase).split())}", (folded, None))
    matcher.make_automaton()
    return matcher


def score_text(text: str, matcher: ahocorasick.Automaton) -> float:
    """0 to 1; one strong stem in an ordinary text gives more than a half, in a text of a million letters little."""
    folded = fold_text(text)
    stems, excused = [], []
    for end, (what, weight) in matcher.iter(folded):
        if weight is None:
            excused.append((end - len(what) + 1, end))
        else:
            stems.append((end - len(what), end, what, weight))
    if not stems:
        return 0.0
    heaviest = {begin: (what, weight) for begin, end, what, weight in sorted(stems, key=lambda s: s[3])
                if not excused or not any(a <= begin and end <= b for a, b in excused)}
    counted = Counter(heaviest.values())
    total = sum(weight * (1 + 0.2 * (min(n, 3) - 1)) for (_, weight), n in counted.items())
    strength = total / (1 + 0.15 * math.log10(1 + len(text) / 1000) + len(text) / LONG_TEXT)
    return strength / (strength + 1.5)


def _score(lexicon: dict[str, float]):
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = build_matcher(lexicon)
        for batch in batches:
            scores = pa.array([score_text(t.as_py(), matcher) for t in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return score


def score_toxicity(documents: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """(doc_id, score) of every document."""
    return texts(documents).mapInArrow(_score(lexicon), "doc_id bigint, score double")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the whole corpus; a quarter of the documents is held out of training."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    lexicon = fit_lexicon(documents, labels.where(fold(F.col("doc_id"), 4) != 2))
    return score_toxicity(documents, lexicon).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

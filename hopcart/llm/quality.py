"""Document quality from a conditional random field over the lines of a text.

Every line is good or bad.  What speaks for either is linear in measures of the line and
of the lines before and after it; a further weight ties neighbouring labels together.
Forward and backward messages give each line's exact probability of being good, and the
document's quality is their mean, weighted by the lines' lengths.

Only documents are labelled, so training starts from lines labelled as their document,
then lets the lines of bad documents change sides as the model sees them, and fits again.
The weights maximise the pseudo-likelihood of the labels, each line given its neighbours.

Null and empty texts have quality 0.  Rows are scored one by one: repeated rows and null or
repeated doc_ids keep their own scores.  Without labelled documents of both kinds every
text that has a line scores 0.5.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcart.llm.samples import fold, labelled_sample
from hopcart.llm.tables import read_table, texts
from hopcart.llm.wordhash import distinct_per_row, hash_words, shingles

TRAINING_ROWS = 6000
THRESHOLD = 0.3
_TEXTS_AT_ONCE = 256
_MEASURES = 31  # a constant, and ten measures of the line and of each neighbour


def _byte_classes() -> np.ndarray:
    """Which bytes are symbols, capitals, digits, white space and sentence marks."""
    table = np.zeros((5, 256), bool)
    for row, signs in enumerate((b"#*$%&|<>!=~^_{}[]\\/@+", bytes(range(65, 91)), b"0123456789", b" \t\x0b\x0c\r", b".,;:?")):
        table[row, list(signs)] = True
    return table


_CLASSES = _byte_classes()


def measure_lines(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(measures, length, text) of every line that isn't empty; texts are counted from 0."""
    parts = pc.split_pattern(column.cast(pa.large_string()), "\n")
    lines, of = parts.flatten(), pc.list_parent_indices(parts).to_numpy()
    keep = pc.greater(pc.binary_length(lines), 0)
    lines, of = lines.filter(keep), of[keep.to_numpy(zero_copy_only=False)]
    n = len(lines)
    if not n:
        return np.zeros((0, _MEASURES)), np.zeros(0), of
    offsets = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset: lines.offset + n + 1]
    data = np.frombuffer(lines.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    begins = offsets[:-1] - offsets[0]
    length = np.diff(offsets).astype(float)
    symbols, capitals, digits, spaces, marks = (
        np.add.reduceat(c[data].astype(np.int32), begins) / length for c in _CLASSES)
    words, pairs = np.zeros(n), np.zeros(n)
    for first, last, hashed, rows in hash_words(lines):
        words[first:last] = np.bincount(rows, minlength=last - first)
        pairs[first:last] = np.bincount(distinct_per_row(*shingles(hashed, rows, 2))[1], minlength=last - first)
    fresh = np.where(words > 1, pairs / np.maximum(words - 1, 1), 1.0)
    own = np.stack([np.minimum(symbols, 0.3) * 4, symbols > 0.03, np.minimum(capitals, 0.6) * 2, capitals > 0.3,
                    np.minimum(digits, 0.5) * 2, np.minimum(marks, 0.2) * 5, 1 - fresh, fresh < 0.6,
                    np.abs(length * (1 - spaces) / np.maximum(words, 1) - 6).clip(0, 20) / 10,
                    np.log1p(length) / 8], 1).astype(float)
    inner = np.r_[False, of[1:] == of[:-1]]
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:][inner[1:]] = own[:-1][inner[1:]]
    after[:-1][inner[1:]] = own[1:][inner[1:]]
    return np.concatenate([np.ones((n, 1)), own, before, after], 1), length, of


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Coefficients of a penalised logistic regression, by damped Newton steps."""
    theta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        slope = x.T @ (weight * (p - y)) + penalty * theta
        curve = (x * (weight * np.maximum(p * (1 - p), 1e-4))[:, None]).T @ x + penalty * np.eye(len(theta))
        step = np.linalg.solve(curve, slope)
        theta -= step * min(1.0, 4 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return theta


@dataclass(frozen=True)
class QualityModel:
    """Weights of a line's measures, the tie between neighbouring labels, and the final scale."""

    measures: np.ndarray
    tie: float
    scale: tuple[float, float]

    def good_lines(self, x: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Each line's probability of being good, by messages passed forward and backward."""
        fields, pull = (x @ self.measures / 2).tolist(), math.tanh(self.tie)
        n, owner = len(fields), of.tolist()

        def pass_on(order: range) -> list[float]:
            into, last, message = [0.0] * n, None, 0.0
            for i in order:
                if owner[i] != last:
                    last, message = owner[i], 0.0
                into[i] = message
                message = math.atanh(pull * math.tanh(fields[i] + message))
            return into

        total = np.array(fields) + pass_on(range(n)) + pass_on(range(n - 1, -1, -1))
        return 1 / (1 + np.exp(-np.clip(2 * total, -60, 60)))

    def qualities(self, column: pa.Array) -> np.ndarray:
        """Length-weighted mean over the lines of each text; 0 for a text without lines."""
        x, length, of = measure_lines(column)
        if not len(of):
            return np.zeros(len(column))
        good = np.bincount(of, self.good_lines(x, of) * length, len(column))
        return good / np.maximum(np.bincount(of, length, len(column)), 1)

    def scores(self, column: pa.Array) -> np.ndarray:
        slope, shift = self.scale
        filled = pc.greater(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        return np.where(filled, 1 / (1 + np.exp(-(slope * self.qualities(column) + shift))), 0.0)


def fit_model(column: pa.Array, labels: np.ndarray) -> QualityModel:
    """A model from texts and their labels (1 good, 0 bad)."""
    x, length, of = measure_lines(column)
    if not len(of) or labels.min() == labels.max():
        return QualityModel(np.zeros(_MEASURES), 0.0, (0.0, 0.0))
    doc = labels[of].astype(float)
    sides = np.array([np.sum(length * (doc == k)) for k in (0, 1)])
    weight = length / length.mean() * np.where(doc == 1, sides.sum() / sides[1], sides.sum() / sides[0]) / 2
    weight = np.minimum(weight, 20)
    now = doc.copy()
    for _ in range(4):
        theta = _logistic(x, now, weight)
        now = np.where(doc == 1, 1.0, (x @ theta > 0).astype(float))
    inner = of[1:] == of[:-1]
    signs, near = 2 * now - 1, np.zeros(len(of))
    near[1:][inner] += signs[:-1][inner]
    near[:-1][inner] += signs[1:][inner]
    theta = _logistic(np.c_[x, near], now, weight)
    model = QualityModel(theta[:-1], float(np.clip(theta[-1] / 2, 0, 1.5)), (0.0, 0.0))
    quality = model.qualities(column)
    slope, shift = _logistic(np.c_[quality, np.ones(len(quality))], labels.astype(float), np.ones(len(labels)), 0.01)
    return QualityModel(model.measures, model.tie, (float(max(slope, 0)), float(shift)))


def _fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sample = list(batches)
    if not sample:
        return
    table = pa.Table.from_batches(sample)
    model = fit_model(table["text"].cast(pa.large_string()).combine_chunks(), table["label"].to_numpy())
    yield pa.RecordBatch.from_arrays([pa.array([[*model.scale, model.tie, *model.measures]])], ["weights"])


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """A model from at most ``rows`` documents whose ``quality`` label is known."""
    sample = labelled_sample(documents, labels, "quality", rows).repartition(1)
    fitted = sample.mapInArrow(_fit, "weights array<double>").first()
    slope, shift, tie, *measures = fitted["weights"] if fitted else (0.0,) * (3 + _MEASURES)
    return QualityModel(np.array(measures), tie, (slope, shift))


def _scores(model: QualityModel, batch: pa.RecordBatch, name: str) -> np.ndarray:
    column = batch.column(name).fill_null("")
    parts = [model.scores(column.slice(k, _TEXTS_AT_ONCE)) for k in range(0, len(column), _TEXTS_AT_ONCE)]
    return np.concatenate(parts) if parts else np.zeros(0)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every document."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(model, batch, "text"))],
                                             ["doc_id", "score"])

    return texts(documents).mapInArrow(score, "doc_id bigint, score double")


def keep_good(documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch, "text") >= threshold))

    return documents.mapInArrow(keep, documents.schema)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the whole corpus; a fifth of the documents is held out of training."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = fit_quality(documents, labels.where(fold(F.col("doc_id"), 5) != 0))
    return score_quality(documents, model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

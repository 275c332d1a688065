"""Document quality by regularised quadratic discriminant analysis.

Texts are described by a dozen statistics, transformed to be roughly normal. Each class gets a mean
and a covariance, the latter shrunk towards the covariance common to both; a document's score
compares the two normal densities and the classes' shares.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.storage import stored

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123)) + bytes(range(128, 256))
_DIGITS = b"0123456789"
_SPACE = b" \t\n\r\x0b\x0c"
_STOPS = b".,;:!?'\"()-"
STATISTICS = (
    "words", "word_length", "upper", "digits", "stops", "symbols", "different_words",
    "different_pairs", "lone_bars", "lines", "words_said_twice",
)


def describe_text(text: bytes | None) -> list[float]:
    """The transformed statistics of a UTF-8 text, in the order of STATISTICS.

    Null and empty texts have no words and all shares zero.
    """
    text = text or b""
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)

    def share(chars: bytes) -> float:
        return (len(text) - len(text.translate(None, chars))) / size

    upper, digits, stops = share(_UPPER), share(_DIGITS), share(_STOPS)
    letters = upper + share(_LOWER)
    symbols = max(1 - letters - digits - stops - share(_SPACE), 0.0) if text else 0.0
    different = len(set(words)) / n
    pairs = len(set(zip(words, words[1:]))) / max(len(words) - 1, 1)
    same = sum(map(bytes.__eq__, words, words[1:])) / n
    lone = text.count(b" | ") / n
    return [
        math.log1p(len(words)),
        math.log1p(size / n),
        *(math.log(0.002 + x) for x in (upper, digits, stops, symbols)),
        different,
        pairs,
        math.log(0.002 + lone),
        math.log(0.002 + text.count(b"\n") / n),
        math.log(0.002 + same),
    ]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, x): the statistics of every document's whole text as an array of doubles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = [describe_text(t.as_py()) for t in b.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(x, pa.list_(pa.float64()))], ["doc_id", "x"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, x array<double>")


@dataclass
class QuadraticDiscriminant:
    """Two normal classes; each whitener is the inverse Cholesky factor of a covariance."""

    means: np.ndarray
    whiteners: np.ndarray
    constants: np.ndarray

    def log_densities(self, x: np.ndarray) -> np.ndarray:
        """Per row and class, the log density times the class's share, up to a common constant."""
        z = np.einsum("kij,nkj->nki", self.whiteners, x[:, None, :] - self.means)
        return self.constants - 0.5 * (z**2).sum(axis=2)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        logs = self.log_densities(x)
        return 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -700, 700)))


def fit(described: DataFrame, shrinkage: float = 0.1) -> QuadraticDiscriminant | float:
    """Fit to all rows (x, label) with label 0 or 1; other labels are left out.

    Only sums of the statistics and of their products leave the executors. With one class alone
    there is nothing to compare: the result is then that class's label as a constant score, and
    0.5 without any rows.
    """
    d = len(STATISTICS)
    sums = [F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(d)]
    squares = [F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"q{i}_{j}") for i in range(d) for j in range(i + 1)]
    rows = described.where("label IN (0, 1)").groupBy("label").agg(F.count("*").alias("n"), *sums, *squares)
    rows = sorted(rows.collect(), key=lambda r: r["label"])
    if len(rows) < 2:
        return float(rows[0]["label"]) if rows else 0.5
    counts = np.array([r["n"] for r in rows], float)
    means = np.array([[r[f"s{i}"] for i in range(d)] for r in rows]) / counts[:, None]
    covariances = np.array(
        [[[r[f"q{max(i, j)}_{min(i, j)}"] for j in range(d)] for i in range(d)] for r in rows]
    ) / counts[:, None, None] - np.einsum("ki,kj->kij", means, means)
    common = np.einsum("k,kij->ij", counts / counts.sum(), covariances)
    covariances = (1 - shrinkage) * covariances + shrinkage * common + 1e-3 * np.eye(d)
    factors = np.linalg.cholesky(covariances)
    logs = np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
    return QuadraticDiscriminant(means, np.linalg.inv(factors), np.log(counts / counts.sum()) - logs)


def _scores(model: QuadraticDiscriminant | float, statistics: pa.Array) -> np.ndarray:
    x = statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
    return np.full(len(x), model) if isinstance(model, float) else model.scores(x)


def score_quality(docs: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> DataFrame:
    """Score every document's quality from 0 to 1: rows (doc_id, score).

    ``docs`` needs doc_id and text; ``labels`` needs doc_id and quality (1 good, 0 poor) for the
    documents to learn from; other columns are ignored. Null and empty texts are scored like any
    other. An empty table gives no rows.
    """
    described = stored(text_statistics(docs), "quality-statistics")
    labels = labels.select(F.col("doc_id").alias("label_id"), F.col("quality").alias("label"))
    model = fit(described.join(labels, described["doc_id"] == labels["label_id"]), shrinkage)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(_scores(model, b.column(1)))], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return described.mapInArrow(run, f"doc_id {id_type}, score double")


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _described(texts: pa.Array) -> pa.Array:
    return pa.array([describe_text(t.as_py()) for t in texts.cast(pa.binary())], pa.list_(pa.float64()))


def drop_poor(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose score is at least ``threshold``, unchanged and with all their columns.

    Documents are stored with their statistics before the model is fitted, so dropping the poor ones
    takes no join. Null and empty texts are scored like any other; an empty table stays empty.
    """
    rows = stored(docs.select(F.struct("*").alias("doc"), _described("text").alias("x")), "quality-documents")
    labels = labels.select(F.col("doc_id").alias("label_id"), F.col("quality").alias("label"))
    model = fit(rows.join(labels, F.col("doc.doc_id") == F.col("label_id")).select("x", "label"))

    @F.arrow_udf(T.DoubleType())
    def score(x: pa.Array) -> pa.Array:
        return pa.array(_scores(model, x))

    return rows.where(score("x") >= threshold).select("doc.*")

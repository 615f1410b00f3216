"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of statistics (length, letter case, marks, repetition), transformed so that they
spread evenly. Spark sums the labelled vectors and their products per class; from these sums come the class means and
covariances, shrunk towards the shared covariance and its diagonal. A score is the probability of the good class from the
difference of the two log densities, whose Mahalanobis distances use Cholesky factors computed once.

Defined results: null and empty texts are scored like ordinary prose; labels other than 0 and 1 and null labels
teach nothing; with labels of one class or none, every text gets that class's score (1 without labels), so that a
filter keeps what nobody has marked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.text import hash_block, text_blocks, with_result

THRESHOLD = 0.7

FEATURES = (
    "bytes_a_word", "upper", "digits", "marks", "marks_a_word", "lines", "repeated_words", "top_word", "echoes", "bars",
    "high_bytes",
)
#: Bytes and words of ordinary prose that every text is counted with, so that a few words alone decide little.
PRIOR_BYTES, PRIOR_WORDS = 120.0, 20.0
#: Upper-case letters, digits, marks, line ends, bars and non-ASCII bytes among the prior bytes.
PRIOR_COUNTS = np.array([3.0, 0.0, 3.0, 0.5, 0.0, 1.0])

_KINDS = np.zeros((256, 6), np.float64)
_KINDS[65:91, 0] = 1
_KINDS[48:58, 1] = 1
_KINDS[[b for b in range(33, 127) if not chr(b).isalnum()], 2] = 1
_KINDS[10, 3] = 1
_KINDS[ord("|"), 4] = 1
_KINDS[128:, 5] = 1


def _spread(share: np.ndarray) -> np.ndarray:
    """Stretch shares near 0 and 1, where most of them lie."""
    return np.arcsin(np.sqrt(np.clip(share, 0, 1)))


def statistics(texts: list[bytes]) -> np.ndarray:
    """One row of transformed statistics for each text, in the order of ``FEATURES``."""
    block = hash_block(0, texts, fold_case=True)
    rows = np.empty((len(texts), len(FEATURES)))
    for k, content in enumerate(texts):
        counts = np.bincount(np.frombuffer(content, np.uint8), minlength=256) @ _KINDS + PRIOR_COUNTS
        upper, digits, marks, lines, bars, high = counts
        words = block.hashes[block.offsets[k] : block.offsets[k + 1]]
        size, n = len(content) + PRIOR_BYTES, len(words) + PRIOR_WORDS
        ordered = np.sort(words)
        edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])) if len(words) else np.zeros(1)
        top = np.diff(edges).max(initial=1) - 1
        rows[k] = (
            np.log(size / n), upper / size, digits / size, marks / size, marks / n / 4, lines / n,
            (len(words) - len(edges) + 1) / n, top / n, np.count_nonzero(words[1:] == words[:-1]) / n, bars / n, high / size,
        )
    rows[:, 1:] = _spread(rows[:, 1:])
    return rows


@dataclass
class Discriminant:
    """Per class: log prior less half the log determinant, mean, and inverse Cholesky factor of the covariance."""

    constant: np.ndarray
    mean: np.ndarray
    whiten: np.ndarray
    fixed: float | None = None

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        if self.fixed is not None:
            return np.full(len(rows), self.fixed)
        density = [c - 0.5 * np.square((rows - m) @ w.T).sum(1) for c, m, w in zip(self.constant, self.mean, self.whiten, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def _vectors(docs: DataFrame, text: str) -> tuple[DataFrame, str]:
    def work(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = np.concatenate([np.empty((0, len(FEATURES)))] + [statistics(texts) for _, texts in text_blocks(column)])
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(FEATURES)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))

    return with_result(docs, "statistics", work, "array<double>", text)


def class_sums(labelled: DataFrame, label: str, vector: str) -> dict[int, np.ndarray]:
    """Per class, the summed products of (1, vector) with itself: count, sums and second moments in one matrix."""
    size = len(FEATURES) + 1
    rows = labelled.select(F.col(label).cast("int").alias("label"), F.col(vector).alias("vector"))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size, size))
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            values = np.reshape(batch.column("vector").flatten().to_numpy(), (-1, size - 1))
            wide = np.column_stack([np.ones(len(values)), values])
            for k in (0, 1):
                total[k] += wide[labels == k].T @ wide[labels == k]
        cells = np.arange(total.size)
        yield pa.RecordBatch.from_pydict({"cell": cells, "total": total.ravel()})

    sums = (
        rows.where(F.col("label").isin(0, 1))
        .mapInArrow(partial, "cell bigint, total double")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .collect()
    )
    total = np.zeros(2 * size * size)
    for row in sums:
        total[row.cell] = row.total
    return dict(enumerate(total.reshape(2, size, size)))


def discriminant(sums: dict[int, np.ndarray], shared: float = 0.1, diagonal: float = 0.05) -> Discriminant:
    """Turn class sums into a discriminant; ``shared`` and ``diagonal`` are the weights of the two shrinkage targets."""
    counts = np.array([sums[k][0, 0] for k in (0, 1)])
    if not counts.all():
        return Discriminant(np.empty(0), np.empty(0), np.empty(0), fixed=0.0 if counts[0] else 1.0)
    means = [sums[k][0, 1:] / counts[k] for k in (0, 1)]
    spreads = [sums[k][1:, 1:] / counts[k] - np.outer(means[k], means[k]) for k in (0, 1)]
    pooled = (counts[0] * spreads[0] + counts[1] * spreads[1]) / counts.sum()
    floor = np.diag(1e-6 + 1e-3 * np.diag(pooled))
    constants, whiten = [], []
    for k in (0, 1):
        weight = (shared * 100 + 1) / (shared * 100 + counts[k] / 10 + 1)
        mixed = (1 - weight) * spreads[k] + weight * pooled
        mixed = (1 - diagonal) * mixed + diagonal * np.diag(np.diag(mixed)) + floor
        factor = np.linalg.cholesky(mixed)
        constants.append(np.log(counts[k] / counts.sum()) - np.log(np.diag(factor)).sum())
        whiten.append(np.linalg.inv(factor))
    return Discriminant(np.array(constants), np.array(means), np.array(whiten))


def labelled_vectors(docs: DataFrame, labels: DataFrame, label: str, key: str, text: str) -> DataFrame:
    """``key, vector, label`` of every text whose key has a label. Only keys and vectors are shuffled, never texts.

    The merge join shuffles them even where the labels are small. Summing would otherwise run in the same tasks as the texts'
    statistics, and each task would hold two Python workers, which stay in memory for the steps after this one.
    """
    made, vector = _vectors(docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")), "text")
    marked = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).dropna()
    return made.select("key", F.col(vector).alias("vector")).join(marked.hint("merge"), "key")


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text") -> Discriminant:
    """Learn from the texts whose key has a label."""
    return discriminant(class_sums(labelled_vectors(docs, labels, label, key, text), "label", "vector"))


def score_quality(docs: DataFrame, model: Discriminant, text: str = "text") -> tuple[DataFrame, str]:
    """Add a column with the probability that each text is of good quality; return its name too."""

    def work(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(np.concatenate([np.empty(0)] + [model.score(statistics(t)) for _, t in text_blocks(column)]))

    return with_result(docs, "quality_score", work, "double", text)

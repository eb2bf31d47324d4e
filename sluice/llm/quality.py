"""Quality classifier: a regularised quadratic discriminant over document statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sluice.llm.hashing import shingle_hashes, utf8_buffer, word_blocks
from sluice.llm.shared import map_batches

FEATURES = (
    "log_words", "log_word_bytes", "upper", "digits", "symbols", "exclamations", "bars", "stops", "other_marks",
    "distinct_words", "distinct_pairs", "repeats_in_place", "words_per_line",
)
_N = len(FEATURES)


def _bytes(characters: str) -> np.ndarray:
    flags = np.zeros(256)
    flags[list(characters.encode())] = 1
    return flags


_SPACE = _bytes(" \t\n\x0b\x0c\r")
_CLASSES = np.stack([
    _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes("0123456789"), _bytes("#*$%&<>@^~_=+{}[]\\/"), _bytes("!"), _bytes("|"),
    _bytes(".,"), _bytes("?;:'\"()-`"), _bytes("\n"), 1 - _SPACE,
], axis=1)


def document_statistics(texts: pa.Array) -> np.ndarray:
    """A row of FEATURES per text: logarithms of sizes, square roots of shares."""
    offsets, data = utf8_buffer(texts)
    spans = list(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True))
    counts = np.stack([np.bincount(data[a:b], minlength=256) for a, b in spans]) @ _CLASSES
    words, distinct, pairs, stays = (np.zeros(len(spans)) for _ in range(4))
    for first, borders, hashes in word_blocks(texts, lower=True):
        for i, (a, b) in enumerate(zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True), first):
            own = hashes[a:b]
            words[i], distinct[i] = b - a, len(np.unique(own))
            pairs[i] = len(np.unique(shingle_hashes(own, 2))) if b > a else 0
            stays[i] = np.count_nonzero(own[1:] == own[:-1])
    size, some = np.maximum(counts[:, 8], 1), np.maximum(words, 1)
    shares = [counts[:, 0] / size, counts[:, 1] / size, *(counts[:, i] / some for i in range(2, 7))]
    return np.column_stack([
        np.log1p(words), np.log1p(size / some), *(np.sqrt(x) for x in shares),
        distinct / some, pairs / some, np.sqrt(stays / some), np.log1p(some / (counts[:, 7] + 1)),
    ])


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Two Gaussian classes; ``inverse_roots`` are the inverted Cholesky factors of their covariances."""

    means: np.ndarray
    inverse_roots: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def fitted(counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, shrinkage: float) -> QuadraticDiscriminant:
        """From each class's row count, sum of vectors and sum of outer products.

        A class covariance is drawn towards the pooled one, and that mixture
        towards its own diagonal, both by ``shrinkage``.
        """
        means = sums / counts[:, None]
        scatter = squares - counts[:, None, None] * means[:, :, None] * means[:, None, :]
        pooled = scatter.sum(0) / counts.sum()
        roots, offsets = [], []
        for k in range(2):
            cov = (1 - shrinkage) * scatter[k] / counts[k] + shrinkage * pooled
            cov = (1 - shrinkage) * cov + shrinkage * np.diag(np.diag(cov)) + 1e-4 * np.eye(len(cov))
            root = np.linalg.cholesky(cov)
            roots.append(np.linalg.inv(root))
            offsets.append(np.log(counts[k] / counts.sum()) - np.log(np.diag(root)).sum())
        return QuadraticDiscriminant(means, np.stack(roots), np.array(offsets))

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1, from the difference of the two log densities."""
        far = [((x - self.means[k]) @ self.inverse_roots[k].T) for k in range(2)]
        logs = [self.offsets[k] - 0.5 * (far[k] ** 2).sum(1) for k in range(2)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit_quality(labelled: DataFrame, shrinkage: float = 0.3, statistics_col: str = "statistics", label_col: str = "label") -> QuadraticDiscriminant | None:
    """Fit on the statistics of all rows with label 0 or 1; only one small sum per class and value leaves the cluster.

    Returns None if a class has no rows, as nothing can then be told apart.
    """

    def work(batch: pa.RecordBatch) -> dict:
        x, labels = batch.column(0).flatten().to_numpy().reshape(-1, _N), batch.column(1).to_numpy()
        own = [x[labels == k] for k in range(2)]
        return {"label": [0, 1], "n": [len(v) for v in own], "sums": [np.concatenate([v.sum(0), (v.T @ v).ravel()]).tolist() for v in own]}

    rows = labelled.where(F.col(label_col).isin(0, 1)).select(F.col(statistics_col).alias("statistics"), F.col(label_col).cast("int").alias("label"))
    partial = map_batches(rows, work, "label long, n long, sums array<double>")
    total = partial.groupBy("label").agg(F.sum("n").alias("n"), *(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(_N + _N * _N))).orderBy("label").collect()
    if len(total) < 2 or min(r.n for r in total) == 0:
        return None
    values = np.array([list(r)[2:] for r in total])
    return QuadraticDiscriminant.fitted(np.array([float(r.n) for r in total]), values[:, :_N], values[:, _N:].reshape(2, _N, _N), shrinkage)


def score_quality(docs: DataFrame, model: QuadraticDiscriminant | None, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score`` from 0 to 1, higher for better texts, to all columns of ``docs``.

    Null and empty texts are scored as texts without words.  Without a model
    every score is 1, so nothing is rejected for lack of labels.  A column
    already named ``score_col`` is replaced.
    """

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                x = document_statistics(batch.column(text_at))
                scores = np.ones(len(x)) if model is None else model.scores(x)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, score_col])

    kept = docs.drop(score_col)
    text_at = kept.columns.index(text_col)
    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField(score_col, DoubleType())]))


def held_out(id_col: str) -> Column:
    """The fifth of the documents that no model may learn from, by a hash of the id; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> DataFrame:
    """Statistics and label of the labelled documents outside the held-out fifth; of an id labelled more than once, the lowest label counts.

    Texts are reduced to their statistics where they are read, so the join moves a few numbers per document, not its text.
    Labels grow with the documents, so they are never broadcast.
    """

    def work(batch: pa.RecordBatch) -> dict:
        x = document_statistics(batch.column(1))
        return {"id": batch.column(0), "statistics": pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * _N, x.ravel())}

    known = labels.where(F.col(id_col).isNotNull() & ~held_out(id_col) & F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.min(label_col).alias("label"))
    own = docs.where(F.col(id_col).isNotNull() & ~held_out(id_col)).select(F.col(id_col).alias("id"), "text")
    kind = own.schema["id"].dataType.simpleString()
    return map_batches(own, work, f"id {kind}, statistics array<double>").join(known.hint("merge").withColumnRenamed(id_col, "id"), "id").select("statistics", "label")

"""Document quality by the votes of similar labelled documents.

Labelled documents are mapped to latent-semantic vectors: the counts of
character-class trigrams, weighted by inverse document frequency and reduced
by a singular value decomposition. The vectors are broadcast, every document
is compared with all of them in blocks of matrix products, and its nearest
labelled documents vote with their cosine similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes fall into 32 classes: lower case, upper case, digits, bytes of other letters, white space, and signs by code.
CLASSES = np.array([0 if 97 <= c <= 122 else 1 if 65 <= c <= 90 else 2 if 48 <= c <= 57 else 3 if c >= 128
                    else 4 if c in (9, 11, 12, 13, 32) else 5 if c == 10 else 6 + c % 26 for c in range(256)], np.int32)
TRIGRAMS = 1 << 15
COLUMNS = 2048
CHUNK = 1 << 20


def trigram_counts(text: str | None) -> np.ndarray:
    """Counts of all class trigrams."""
    data = (text or "").encode("utf-8", "surrogatepass")
    classes = CLASSES[np.frombuffer(data, np.uint8)]
    counts = np.zeros(TRIGRAMS, np.float32)
    for at in range(0, max(len(classes) - 2, 0), CHUNK):
        part = classes[at:at + CHUNK + 2]
        counts += np.bincount(part[:-2] * 1024 + part[1:-1] * 32 + part[2:], minlength=TRIGRAMS)
    return counts


class QualityModel:
    """Fitted columns, weights, projection, and the labelled vectors with their labels."""

    def __init__(self, texts: list[str | None], labels: list[int], size: int, neighbours: int):
        shown = np.zeros(TRIGRAMS, np.int64)
        for text in texts:
            shown += trigram_counts(text) > 0
        # The trigrams in most documents, so that the fitted rows stay small.
        self.columns = np.sort(np.argsort(-shown, kind="stable")[:COLUMNS])
        self.weights = (np.log((1 + len(texts)) / (1 + shown[self.columns])) + 0.1).astype(np.float32)
        self.neighbours = neighbours
        counts = np.zeros((len(texts), len(self.columns)), np.float32)
        for row, text in enumerate(texts):
            counts[row] = trigram_counts(text)[self.columns]
        rows = self._weighted(counts)
        _, vectors = np.linalg.eigh(rows.T @ rows)
        self.basis = np.ascontiguousarray(vectors[:, ::-1][:, :size], dtype=np.float32)
        self.vectors = self._unit(rows @ self.basis)
        self.labels = np.array(labels, np.float32)

    def _weighted(self, counts: np.ndarray) -> np.ndarray:
        return self._unit(np.log1p(counts) * self.weights)

    @staticmethod
    def _unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Similarity-weighted mean label of each text's nearest labelled documents."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        counts = np.stack([trigram_counts(t)[self.columns] for t in texts])
        cosines = self._unit(self._weighted(counts) @ self.basis) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(cosines, near, 1).astype(np.float64), 1e-6) ** 8
        return (votes * self.labels[near]).sum(1) / votes.sum(1)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, sample: int) -> list:
    """(text, label) of `sample` labelled documents at most, chosen by a hash of their id.

    Rows with a null label or id are left out. Only these texts come to the driver."""
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label).alias("its_label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return rows.orderBy("doc_id", "text").limit(sample).select("text", "its_label").collect()


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000, size: int = 64,
                neighbours: int = 15) -> QualityModel:
    """Fit on `sample` labelled documents at most. `labels` has doc_id and quality."""
    rows = labelled_sample(docs, labels, "quality", sample)
    return QualityModel([r["text"] for r in rows], [r["its_label"] for r in rows], size, neighbours)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """`docs` with a double column `quality_score` from 0 to 1, null and empty texts included."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select(*[f"`{c}`" for c in docs.columns if c != "quality_score"])
    schema = T.StructType([*kept.schema.fields, T.StructField("quality_score", T.DoubleType())])

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            scores = [shared.value.scores([t.as_py() for t in texts[at:at + 256]]) for at in range(0, len(texts), 256)]
            column = pa.array(np.concatenate(scores) if scores else np.zeros(0), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], schema.fieldNames())

    return kept.mapInArrow(run, schema)

"""Logistic regression on hashed features by follow-the-regularised-leader updates."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow import map_texts, utf8

#: A model is fitted on about this many labelled rows, drawn by a hash of their id.
MAX_ROWS = 10_000


@dataclass(frozen=True)
class Rates:
    """Step size, its offset, the two penalties, and passes over the sample."""

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 1e-4
    passes: int = 4


class Ftrl:
    """Per-coordinate follow-the-regularised-leader for the logistic loss."""

    def __init__(self, size: int, rates: Rates):
        self.rates, self.z, self.n = rates, np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        r, z = self.rates, self.z[at]
        return -np.sign(z) * np.maximum(np.abs(z) - r.l1, 0) / ((r.beta + np.sqrt(self.n[at])) / r.alpha + r.l2)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        """One step on a row with distinct features ``at``."""
        w = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
        step = (np.sqrt(self.n[at] + slope * slope) - np.sqrt(self.n[at])) / self.rates.alpha
        self.z[at] += slope - step * w
        self.n[at] += slope * slope


def labelled(docs: DataFrame, labels: DataFrame, target: str, fold: tuple[int, int], max_rows: int = MAX_ROWS) -> DataFrame:
    """(text, label, place) of a bounded sample of the labelled rows whose fold
    isn't held out. Rows without id or label don't count."""
    rows = labels.select("doc_id", F.col(target).cast("int").alias("label")).dropna().where(~held_out("doc_id", *fold))
    place = F.xxhash64("doc_id")
    share = min(1.0, max_rows / max(1, rows.count()))
    sample = rows.where(place <= (2 * share - 1) * 2.0**63)
    # The sample is bounded by max_rows, so it can go to every task.
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label", place.alias("place"))


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the checksum of the id as text falls into ``fold`` of ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


Features = Callable[[bytes], tuple[np.ndarray, np.ndarray]]


def fit(sample: DataFrame, features: Callable[[], Features], rates: Rates) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features and their weights, without those of weight zero.

    ``features()`` makes the function that turns a text into its features
    (repeats add up) and their values. The bounded sample's features pass
    through one task, in the order of place.
    """

    def extract(batch: pa.RecordBatch) -> dict:
        of, at, values = features(), [], []
        for text in utf8(batch):
            ids, weights = of(text)
            ids, inverse = np.unique(ids, return_inverse=True)
            at.append(ids.astype(np.int64).tobytes())
            values.append(np.bincount(inverse, weights, len(ids)).astype(np.float32).tobytes())
        return {"label": batch.column("label"), "place": batch.column("place"), "at": at, "values": values}

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("at", "values", "label")), strict=True)]
        known = np.unique(np.concatenate([np.zeros(0, np.int64), *(np.unique(np.frombuffer(b"".join(r[0] for r in rows[i : i + 500]), np.int64)) for i in range(0, len(rows), 500))]))
        rows = [(np.searchsorted(known, np.frombuffer(at, np.int64)).astype(np.int32), np.frombuffer(v, np.float32), y) for at, v, y in rows]
        model = Ftrl(len(known), rates)
        for _ in range(rates.passes):
            for at, values, label in rows:
                model.learn(at, values.astype(float), label)
        weights = model.weights()
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array([known[kept].tobytes()]), pa.array([weights[kept].tobytes()])], names=["ids", "weights"])

    rows = map_texts(sample, extract, "label int, place long, at binary, values binary")
    fitted = rows.repartition(1).sortWithinPartitions("place", "label", "at", "values").mapInArrow(learn, "ids binary, weights binary").collect()
    parts = [(np.frombuffer(r.ids, np.int64), np.frombuffer(r.weights, float)) for r in fitted]
    return parts[0] if parts else (np.zeros(0, np.int64), np.zeros(0))


def probability(score: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(score, -35, 35))))

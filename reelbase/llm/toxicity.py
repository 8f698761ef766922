"""Toxicity scores from a linear classifier on character n-grams.

Every text is seen as the set of its byte n-grams, hashed into a fixed table. Each n-gram's
feature value is the naive Bayes log-count ratio between toxic and clean texts, and logistic
regression learns the weights of those scaled features. The n-grams whose ratio is furthest
from chance, measured in standard errors, take part; the others have weight zero.

The model is fitted on a bounded sample of labelled rows, half of each class, and its
intercept is moved to the share of toxic rows among all labels. Tasks count the n-grams of the
sample, so what reaches the driver is one bit per text and chosen n-gram, however long the texts
are. Scoring reads whole texts.

Defined results: null and empty texts get the score of a text without n-grams; labels that
are null are ignored; with labels of one class only, or none, every score is the share of
toxic rows (0.5 if there is no label); other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelbase.llm.batches import slices, with_columns
from reelbase.operators.common import cut_lineage

ORDERS = (4, 5, 6)
TABLE_BITS = 20
# Labelled texts that the fit reads at most, half of them toxic.
SAMPLE_ROWS = 6000
FEATURES = 1024
STEPS = 500
RIDGE = 1e-3
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def grams(texts: list[str | None], chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, table place) pairs of all n-grams, or of the chosen places."""
    gap = b" " * max(ORDERS)
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    data = LOWER[np.frombuffer(gap + gap.join(parts) + gap, np.uint8)].astype(np.uint64)
    ends = np.cumsum([len(p) + len(gap) for p in parts])
    code, found = data, []
    for n in range(2, max(ORDERS) + 1):
        code = code[:-1] * np.uint64(1_000_003) + data[n - 1:]
        if n in ORDERS:
            place = (code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
            at = np.arange(len(place)) if chosen is None else np.flatnonzero(chosen[place])
            # An n-gram belongs to the text before whose end gap it starts.
            found.append(np.searchsorted(ends, at, "right") << TABLE_BITS | place[at])
    pairs = np.unique(np.concatenate(found))
    pairs = pairs[pairs >> TABLE_BITS < len(parts)]
    return pairs >> TABLE_BITS, pairs & (1 << TABLE_BITS) - 1


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    """Weight per table place (zero for most) and the intercept."""

    weights: np.ndarray
    intercept: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        rows, places = grams(texts, self.weights != 0)
        return sigmoid(self.intercept + np.bincount(rows, self.weights[places], len(texts)))


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each table place, in how many toxic and clean texts of a partition it occurs."""
    counts = np.zeros((2, 1 << TABLE_BITS), np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            toxic = part.column(1).to_numpy(zero_copy_only=False).astype(bool)
            rows, places = grams(part.column(0).to_pylist())
            counts[0] += np.bincount(places[toxic[rows]], minlength=1 << TABLE_BITS)
            counts[1] += np.bincount(places[~toxic[rows]], minlength=1 << TABLE_BITS)
    at = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(c[at]) for c in counts)],
                                     names=["place", "in_toxic", "in_clean"])


def telling_grams(sample: DataFrame, n_toxic: int, n_clean: int) -> tuple[np.ndarray, np.ndarray]:
    """Table places whose log-count ratio is furthest from chance, and these ratios."""
    counts = sample.mapInArrow(count_grams, "place long, in_toxic long, in_clean long").groupBy(
        "place").agg(F.sum("in_toxic").alias("t"), F.sum("in_clean").alias("c"))
    p, q = (F.col("t") + 1) / (n_toxic + 2), (F.col("c") + 1) / (n_clean + 2)
    ratio = F.log(p / q)
    error = F.sqrt((1 - p) / (F.col("t") + 1) + (1 - q) / (F.col("c") + 1))
    rows = counts.select("place", ratio.alias("ratio"), F.abs(ratio / error).alias("strength")).orderBy(
        F.desc("strength"), "place").limit(FEATURES).collect()
    return np.array([r["place"] for r in rows], np.int64), np.array([r["ratio"] for r in rows])


def fit_sample(sample: DataFrame, share: float) -> ToxicityModel:
    """Fit on rows (text, toxic); ``share`` is the part of toxic rows where scores are used."""
    weights = np.zeros(1 << TABLE_BITS)
    prior = float(np.log(max(share, 1e-6) / max(1 - share, 1e-6)))
    sizes = dict(sample.groupBy("toxic").count().collect())
    n_toxic, n_clean = sizes.get(True, 0), sizes.get(False, 0)
    if not n_toxic or not n_clean:
        return ToxicityModel(weights, prior)
    chosen, ratio = telling_grams(sample, n_toxic, n_clean)
    if not len(chosen):
        return ToxicityModel(weights, prior)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = np.full(1 << TABLE_BITS, -1)
        column[chosen] = np.arange(len(chosen))
        for batch in batches:
            for part in slices(batch, "text"):
                rows, places = grams(part.column(0).to_pylist(), column >= 0)
                present = np.zeros((part.num_rows, len(chosen)), bool)
                present[rows, column[places]] = True
                bits = [row.tobytes() for row in np.packbits(present, axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(1), pa.array(bits, pa.binary())], names=["toxic", "present"])

    # At most SAMPLE_ROWS rows of FEATURES bits; sorted, so that reruns add up in equal order.
    rows = sorted((r["toxic"], bytes(r["present"]))
                  for r in sample.mapInArrow(features, "toxic boolean, present binary").collect())
    bits = np.frombuffer(b"".join(b for _, b in rows), np.uint8).reshape(len(rows), -1)
    x = np.unpackbits(bits, axis=1, count=len(chosen)) * ratio.astype(np.float32)
    target = np.array([toxic for toxic, _ in rows], np.float32)
    beta, bias = np.zeros(len(chosen), np.float32), 0.0
    # Gradient steps with momentum; the step is bounded by the largest row.
    rate = 4 / (1 + float(np.quantile((x * x).sum(1), 0.99)))
    velocity, push = np.zeros_like(beta), 0.0
    for _ in range(STEPS):
        miss = (sigmoid(x @ beta + bias) - target) / len(target)
        velocity = 0.9 * velocity - rate * (x.T @ miss + RIDGE * beta)
        push = 0.9 * push - rate * float(miss.sum())
        beta, bias = beta + velocity, bias + push
    weights[chosen] = beta * ratio
    return ToxicityModel(weights, bias + prior - float(np.log(n_toxic / n_clean)))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> ToxicityModel:
    """Fit on at most ``SAMPLE_ROWS`` labelled texts, chosen by a hash of their id."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(
        F.col(id_col).alias("_id")).agg((F.max(label_col) > 0).alias("_toxic"))
    counts = dict(known.groupBy("_toxic").count().collect())
    order = F.xxhash64("_id")
    sample = known.where("_toxic").orderBy(order).limit(SAMPLE_ROWS // 2).unionByName(
        known.where("NOT _toxic").orderBy(order).limit(SAMPLE_ROWS // 2))
    texts = cut_lineage(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(
        F.broadcast(sample), "_id").dropDuplicates(["_id"]).select("text", F.col("_toxic").alias("toxic")))
    total = sum(counts.values())
    return fit_sample(texts, counts.get(True, 0) / total if total else 0.5)


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
          score_col: str = "score") -> DataFrame:
    """Add the probability that a text is labelled toxic."""
    places = np.flatnonzero(model.weights)
    shared = docs.sparkSession.sparkContext.broadcast(
        (places, model.weights[places], model.intercept))
    models: list[ToxicityModel] = []

    def compute(texts: pa.Array) -> list[pa.Array]:
        if not models:
            where, values, intercept = shared.value
            weights = np.zeros(1 << TABLE_BITS)
            weights[where] = values
            models.append(ToxicityModel(weights, intercept))
        return [pa.array(models[0].scores(texts.to_pylist()), pa.float64())]

    return with_columns(docs, text_col, [T.StructField(score_col, T.DoubleType())], compute)

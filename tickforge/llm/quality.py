"""Score text quality with a small byte-level convolutional network in NumPy.

A text is cut into overlapping chunks of 16 bytes, one every 8 bytes, to its
very end. Each chunk meets learned filters over learned byte vectors; the
largest response of every filter over the whole text is combined into one
probability. Memory holds one block of texts at a time, so texts may have any
length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.texts import beside, blocks, free_name, keyed, table

STRIDE = 8
BYTE_DIMS = 6
FILTERS = 24
# Most labelled texts of each class that the network is fitted on.
SAMPLE_PER_CLASS = 700

SCORES = "doc_id long, score double"


@dataclass
class Network:
    """byte_vectors (256, d); filters (2 * STRIDE * d, f); bias (f,); weights (f,); offset (1,)."""

    byte_vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [self.byte_vectors, self.filters, self.bias, self.weights, self.offset]


def aligned(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Copy texts to starts that are multiples of STRIDE, each followed by at least STRIDE zero bytes."""
    sizes = np.diff(offsets)
    steps = -(-sizes // STRIDE) + 1
    firsts = np.concatenate(([0], np.cumsum(steps)))
    out = np.zeros(int(firsts[-1]) * STRIDE, np.uint8)
    out[np.repeat(firsts[:-1] * STRIDE - offsets[:-1], sizes) + np.arange(len(data))] = data
    return out, firsts


def responses(net: Network, data: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Filter responses of each chunk; the last step of a text starts no chunk."""
    steps = net.byte_vectors[data].reshape(-1, STRIDE * net.byte_vectors.shape[1])
    half = len(net.filters) // 2
    out = steps @ net.filters[:half]
    after = (steps @ net.filters[half:])[1:]
    ends = firsts[1:] - 1
    after[ends[:-1]] = 0  # the next text's first step is no part of this one
    out[:-1] += after
    out[ends[np.diff(firsts) > 1]] = -np.inf
    return out


def score(net: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability of good quality for each text of a block."""
    data, firsts = aligned(data, offsets)
    peaks = np.maximum.reduceat(responses(net, data, firsts), firsts[:-1], axis=0)
    z = np.maximum(peaks + net.bias, 0) @ net.weights + net.offset
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(texts: list[str | None], labels: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit the network by Adam on the logistic loss. Without texts it scores 0.5."""
    rng = np.random.default_rng(seed)
    f32 = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
    net = Network(f32(256, BYTE_DIMS, scale=0.5), f32(2 * STRIDE * BYTE_DIMS, FILTERS, scale=0.15), np.zeros(FILTERS, np.float32), f32(FILTERS, scale=0.1) if texts else np.zeros(FILTERS, np.float32), np.zeros(1, np.float32))
    moments = [(np.zeros_like(a), np.zeros_like(a)) for a in net.arrays()]
    coded = [(t or "").encode() for t in texts]
    # Short cuttings of good texts, so that brevity alone doesn't count against a text.
    good = [t for t, y in zip(coded, labels) if y == 1 and t]
    cuts = [t[: rng.integers(1, 80)] for t in good[::2]]
    coded, labels = coded + cuts, np.concatenate((labels, np.ones(len(cuts), np.float32)))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(coded))
        for rows in (order[i : i + batch] for i in range(0, len(order), batch)):
            step += 1
            for value, slope, (m, v) in zip(net.arrays(), gradients(net, [coded[i] for i in rows], labels[rows]), moments):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def gradients(net: Network, texts: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
    """Slopes of the mean loss; only the chunk with a filter's largest response carries one."""
    raw = np.frombuffer(b"".join(texts), np.uint8)
    data, firsts = aligned(raw, np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64))
    out = responses(net, data, firsts)
    best = np.array([out[a:b].argmax(0) + a for a, b in zip(firsts[:-1], firsts[1:])])
    windows = np.minimum(best[..., None] * STRIDE + np.arange(2 * STRIDE), len(data) - 1)  # text, filter, byte
    codes = data[windows]
    vectors = net.byte_vectors[codes].reshape(*best.shape, -1)
    active = np.maximum(np.take_along_axis(out, best, 0) + net.bias, 0)
    z = active @ net.weights + net.offset
    error = ((1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) / len(labels)).astype(np.float32)
    back = error[:, None] * net.weights * (active > 0)
    by_byte = np.zeros_like(net.byte_vectors)
    np.add.at(by_byte, codes.reshape(-1), (back[..., None] * net.filters.T).reshape(-1, net.byte_vectors.shape[1]))
    return [by_byte, np.einsum("tf,tfk->kf", back, vectors), back.sum(0), error @ active + 1e-4 * net.weights, error.sum(keepdims=True)]


def scorer(net: Network):
    """An Arrow scan that scores whole texts."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [score(net, data, offsets) for _, data, offsets in blocks(batch.column("text"), 1 << 20)]
            if parts:
                yield table({"doc_id": batch.column("doc_id"), "score": np.concatenate(parts).astype(np.float64)})

    return rate


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> tuple[list[str | None], np.ndarray]:
    """At most ``per_class`` texts of each class, chosen by a hash of the id; the only rows a fit sees."""
    marks = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("mark")).dropna()
    chosen = None
    for mark in (0, 1):
        some = marks.where(F.col("mark") == mark).join(docs.select("doc_id"), "doc_id", "semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = some if chosen is None else chosen.union(some)
    rows = sorted(docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "mark").collect(), key=lambda r: (r[0], r[1] or ""))
    return [r[1] for r in rows], np.array([r[2] for r in rows], np.float32)


def quality_scores(docs: DataFrame, labels: DataFrame, trainable: str = "true", per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` (0 to 1, higher is better), ``predicted``.

    ``docs`` has ``doc_id``, ``text``; ``labels`` has ``doc_id``, ``quality`` (0
    or 1); other columns are ignored, and only text bytes enter a score.
    ``trainable`` is a SQL condition on ``doc_id`` for rows that the fit may
    learn from. A null text counts as empty and gets the score of an empty text;
    equal texts get equal scores; without labelled rows every score is 0.5.
    """
    docs = keyed(docs)
    scored = docs.mapInArrow(scorer(fit(*labelled_sample(docs.where(trainable), labels, per_class))), SCORES)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def of_good_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """The documents that score at least 0.5, with all their columns."""
    net = fit(*labelled_sample(keyed(docs), labels, per_class))
    rated = free_name(docs, "rated")
    return beside(docs, scorer(net), SCORES, rated).where(f"{rated}.score >= 0.5").drop(rated)

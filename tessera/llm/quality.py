"""A small convolutional network over bytes that scores the quality of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEP = 4  # bytes from one window to the next; a window is two steps wide
HALF = 32  # windows in half a chunk; chunks are two halves wide and overlap by one
#: Each byte as its eight bits, which tell letters, cases, digits and marks apart.
BITS = (((np.arange(256)[:, None] >> np.arange(8)) & 1) * 2 - 1).astype(np.float32)


@dataclass
class Network:
    """Filters over windows of bytes, the highest response of each in a chunk, one unit on top."""

    filters: np.ndarray  # 2 x (8 * STEP) x n
    bias: np.ndarray
    top: np.ndarray
    top_bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.filters, self.bias, self.top, self.top_bias]


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bits of all texts, one row a step, each text filled up with zeros; the rows of each text."""
    rows = np.array([max(2, -(-len(t) // STEP) + 1) for t in texts])
    data = np.zeros(rows.sum() * STEP, np.uint8)
    for text, end, n in zip(texts, np.cumsum(rows) * STEP, rows * STEP, strict=True):
        data[end - n:end - n + len(text)] = np.frombuffer(text, np.uint8)
    return BITS[data].reshape(-1, 8 * STEP), rows


def forward(net: Network, texts: list[bytes]) -> dict[str, np.ndarray]:
    """Log odds of every text, with the steps on the way there."""
    steps, rows = windows(texts)
    ends = np.cumsum(rows)
    response = steps @ net.filters[0] + net.bias
    response[:-1] += steps[1:] @ net.filters[1]
    response[ends - 1] = 0  # the last window would reach into the next text
    np.maximum(response, 0, out=response)
    halves = -(-rows // HALF)
    last = np.cumsum(halves)
    place = np.arange(last[-1]) - np.repeat(last - halves, halves)
    starts = np.repeat(ends - rows, halves) + place * HALF
    half = np.maximum.reduceat(response, starts, axis=0)
    after = np.arange(len(half)) + 1
    after[last - 1] -= 1
    chunk = np.maximum(half, half[after])
    odds = np.add.reduceat(chunk @ net.top + net.top_bias, last - halves) / halves
    return {"steps": steps, "rows": rows, "response": response, "starts": starts, "half": half, "after": after,
            "chunk": chunk, "halves": halves, "odds": odds}


def gradients(net: Network, texts: list[bytes], label: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    s = forward(net, texts)
    error = (1 / (1 + np.exp(-s["odds"])) - label) * weight / len(texts)
    by_chunk = np.repeat(error / s["halves"], s["halves"]).astype(np.float32)
    to_chunk = by_chunk[:, None] * net.top
    to_half = to_chunk * (s["half"] == s["chunk"])
    np.add.at(to_half, s["after"], to_chunk * (s["half"] < s["chunk"]))
    length = np.diff(np.append(s["starts"], len(s["response"])))
    hit = (s["response"] == np.repeat(s["half"], length, axis=0)) & (s["response"] > 0)
    share = to_half / np.maximum(1, np.add.reduceat(hit, s["starts"], axis=0, dtype=np.float32))
    back = hit * np.repeat(share, length, axis=0)
    filters = np.stack([s["steps"].T @ back, s["steps"][1:].T @ back[:-1]])
    return [filters, back.sum(0), s["chunk"].T @ by_chunk, np.array([by_chunk.sum()], np.float32)]


def train(texts: list[bytes], labels: list[int], filters: int = 16, epochs: int = 12, batch: int = 32,
          rate: float = 0.01, seed: int = 7) -> Network:
    """Fit a network by Adam; both labels weigh the same, however many texts have them."""
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.1, (2, 8 * STEP, filters)).astype(np.float32), np.zeros(filters, np.float32),
                  rng.normal(0, 0.1, filters).astype(np.float32), np.zeros(1, np.float32))
    label = np.array(labels, np.float32)
    share = np.clip(label.mean() if len(label) else 0.5, 0.01, 0.99)
    weight = np.where(label == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    first, second, t = [0.0] * 4, [0.0] * 4, 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for k in range(0, len(order), batch):
            part, t = order[k:k + batch], t + 1
            found = gradients(net, [texts[i] for i in part], label[part], weight[part])
            step = rate * (1 - epoch / epochs)
            for i, (p, g) in enumerate(zip(net.parameters(), found, strict=True)):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                p -= step * (first[i] / (1 - 0.9 ** t)) / (np.sqrt(second[i] / (1 - 0.999 ** t)) + 1e-8)
    return net


def fit(docs: DataFrame, labels: DataFrame, sample: int = 3000, text: str = "text", key: str = "doc_id",
        label: str = "quality") -> Network:
    """Train on ``sample`` labelled documents at most, drawn by a hash of their keys.

    Rows whose key, text or label is null are left out, and so are labels other than 0 and 1.
    Without any labelled document, the network is untrained and scores about one half.
    """
    chosen = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).alias("__label"))
    chosen = chosen.dropDuplicates([key]).orderBy(F.xxhash64(key), key).limit(sample)
    rows = docs.where(F.col(text).isNotNull()).select(key, F.col(text).alias("__text")).join(F.broadcast(chosen), key)
    rows = rows.select("__label", "__text").toArrow().to_pylist()
    rows.sort(key=lambda r: (r["__text"], r["__label"]))
    return train([r["__text"].encode() for r in rows], [r["__label"] for r in rows])


def score(docs: DataFrame, net: Network, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that a text is of good quality, from 0 to 1.

    The network sees each whole text in overlapping chunks and averages their log odds, so a
    long text weighs all its parts.  A null text scores as an empty one.  Every row is scored
    by itself; a column of ``docs`` named score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def scores(batch: pa.Array) -> pa.Array:
        out, part, size = [], [], 0
        for i, value in enumerate(batch):
            part.append((value.as_buffer() if value.is_valid else None) or b"")
            size += len(part[-1])
            if size > 1 << 18 or i + 1 == len(batch):
                out.append(1 / (1 + np.exp(-forward(shared.value, [bytes(p) for p in part])["odds"].astype(float))))
                part, size = [], 0
        return pa.array(np.concatenate(out) if out else [], pa.float64())

    return docs.withColumn("score", F.arrow_udf(scores, "double")(F.col(text)))

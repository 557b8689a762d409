"""Document quality from a byte-level convolutional network in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A filter sees WIDTH bytes and starts at every byte.  Its answers are averaged
#: within chunks of CHUNK bytes, which overlap by half.
WIDTH, FILTERS, HIDDEN, CHUNK = 4, 16, 16, 64
HALF = CHUNK // 2
#: Bytes convolved at once, so that memory does not follow the longest text.
BLOCK = 2048 * CHUNK
#: Bounds of the training sample: labelled texts, and the length up to which one is taken.
TRAIN_TEXTS, TRAIN_BYTES = 3_000, 6_000
BATCHES, BATCH, STEP = 380, 32, 0.01


class ByteCnn:
    """Convolution, largest chunk average per filter, one hidden layer, one probability.

    The filters are one table per byte offset, so a convolution is WIDTH look-ups
    and a sum.
    """

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        shapes = {"filters": (WIDTH, 256, FILTERS), "mix": (FILTERS, HIDDEN), "out": (HIDDEN,)}
        self.p = {k: rng.normal(0, 0.5 if k == "filters" else 0.3, v).astype(np.float32) for k, v in shapes.items()}
        self.p |= {k: np.zeros(n, np.float32) for k, n in (("bias", FILTERS), ("mix_bias", HIDDEN), ("out_bias", 1))}

    @staticmethod
    def blocks(text: bytes) -> Iterator[np.ndarray]:
        """The text in blocks that share half a chunk, zero-padded to whole half chunks."""
        for at in range(0, max(len(text) - HALF, 1), BLOCK - HALF):
            part = text[at : at + BLOCK + WIDTH - 1]
            size = min(BLOCK, -(-max(len(part), CHUNK) // HALF) * HALF)
            yield np.frombuffer(part.ljust(size + WIDTH - 1, b"\0")[: size + WIDTH - 1], np.uint8)

    def convolve(self, data: np.ndarray) -> np.ndarray:
        n = len(data) - WIDTH + 1
        total = self.p["filters"][0][data[:n]]
        for k in range(1, WIDTH):
            total += self.p["filters"][k][data[k : k + n]]
        total += self.p["bias"]
        return np.maximum(total, 0, out=total)

    @staticmethod
    def chunks(answers: np.ndarray) -> np.ndarray:
        halves = answers.reshape(-1, HALF, FILTERS).sum(axis=1)
        return (halves[:-1] + halves[1:]) / CHUNK

    def head(self, pooled: np.ndarray) -> tuple[np.ndarray, float]:
        hidden = np.maximum(pooled @ self.p["mix"] + self.p["mix_bias"], 0)
        return hidden, float(1 / (1 + np.exp(-(hidden @ self.p["out"] + self.p["out_bias"][0]))))

    def score(self, text: str | None) -> float:
        """Probability of label 1 for the whole text; null counts as empty."""
        best = np.zeros(FILTERS, np.float32)
        for data in self.blocks((text or "").encode()):
            best = np.maximum(best, self.chunks(self.convolve(data)).max(axis=0))
        return self.head(best)[1]

    def gradients(self, data: np.ndarray, label: int, into: dict[str, np.ndarray]) -> None:
        """Add the log-loss gradients of one text, whose largest chunks alone pass any on."""
        answers = self.convolve(data)
        means = self.chunks(answers)
        largest, every = means.argmax(axis=0), np.arange(FILTERS)
        pooled = means[largest, every]
        hidden, score = self.head(pooled)
        error = np.float32(score - label)
        back = error * self.p["out"] * (hidden > 0)
        into["out"] += error * hidden
        into["out_bias"] += error
        into["mix"] += np.outer(pooled, back)
        into["mix_bias"] += back
        at = largest * HALF + np.arange(CHUNK)[:, None]
        passed = (answers[at, every] > 0) * (self.p["mix"] @ back / CHUNK)
        into["bias"] += passed.sum(axis=0)
        for k in range(WIDTH):
            np.add.at(into["filters"][k], (data[at + k], every), passed)

    def fit(self, texts: list[str], labels: list[int], seed: int = 7) -> ByteCnn:
        """Adam over shuffled batches; the seed makes a repeated fit give the same model."""
        rng = np.random.default_rng(seed)
        data = [next(self.blocks(text.encode())) for text in texts]
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        order = np.zeros(0, int)
        for step in range(1, BATCHES + 1 if data else 1):
            if not len(order):
                order = rng.permutation(len(data))
            batch, order = order[:BATCH], order[BATCH:]
            grads = {k: np.zeros_like(v) for k, v in self.p.items()}
            for i in batch:
                self.gradients(data[i], labels[i], grads)
            for k, grad in grads.items():
                grad /= len(batch)
                mean[k] += 0.1 * (grad - mean[k])
                square[k] += 0.001 * (grad * grad - square[k])
                scale = np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8
                self.p[k] -= (STEP * mean[k] / (1 - 0.9**step) / scale).astype(np.float32)
        return self


def train_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> ByteCnn:
    """A network fitted to at most ``TRAIN_TEXTS`` labelled rows, drawn by the hash of their ids.

    Rows whose label or text is null are left out.  Without any row the network
    keeps its starting values.  The texts, at most ``TRAIN_TEXTS * TRAIN_BYTES``
    bytes, are all that reaches the driver.
    """
    drawn = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .where("id is not null and label in (0, 1)")
        .orderBy(F.xxhash64("id"), "label")
        .limit(TRAIN_TEXTS)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    short = texts.where(F.octet_length("text") <= TRAIN_BYTES)
    rows = short.join(drawn, "id").limit(TRAIN_TEXTS).collect()
    rows.sort(key=lambda row: (row.id, row.text, row.label))
    return ByteCnn().fit([row.text for row in rows], [row.label for row in rows])


def quality_score(spark: SparkSession, text: Column, model: ByteCnn) -> Column:
    """Probability from 0 to 1 that a whole text is of good quality; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return score(text)

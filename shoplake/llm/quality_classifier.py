"""Quality classifier on learned subword embeddings.

Every hashed word and character n-gram has a learned vector; a document is the average of its
n-grams' vectors, and a softmax layer turns that into the probability of either class. Vectors and
layer are trained together by stochastic gradient descent in numpy, on a bounded sample of
labelled documents. Because the layer is linear in the average, each n-gram's vector can be
multiplied with it once after training; scoring then averages one number for each n-gram.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.features import BUCKETS, SAMPLE_ROWS, bags, fit, labelled_sample, mean_weights, remainder
from shoplake.llm.textbatch import Texts, add_columns

DIMENSIONS = 12
EPOCHS = 6
LEARNING_RATE = 0.3


def train(sample: pa.Table, seed: int = 17) -> tuple[np.ndarray, list[float]]:
    """Fit on columns `text` and `label`; returns each bucket's margin for class 1, and the bias.

    Without rows, or with one class only, the margin is 0 and the bias says what was seen.
    """
    label = sample.column("label").to_numpy().astype(np.int64)
    share = (label.sum() + 1) / (len(label) + 2)
    bias = np.array([0.0, np.log(share / (1 - share))])
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32)
    squares = np.full(BUCKETS, 1e-8, dtype=np.float32)
    if 0 < label.sum() < len(label):
        documents = bags(sample.column("text").combine_chunks())
        steps, done = EPOCHS * len(documents), 0
        for _ in range(EPOCHS):
            for i in rng.permutation(len(documents)):
                rate = LEARNING_RATE * (1 - done / steps)
                done += 1
                ids, shares = documents[i]
                if not len(ids):
                    continue
                hidden = shares @ vectors[ids]
                logits = hidden @ layer + bias
                error = np.exp(logits - logits.max())
                error /= error.sum()
                error[label[i]] -= 1
                back = (layer @ error).astype(np.float32)
                layer -= (rate * np.outer(hidden, error)).astype(np.float32)
                bias -= 0.1 * rate * error
                # Steps are divided by each bucket's past gradients, so that rare n-grams learn too.
                squares[ids] += shares * shares * (back @ back)
                vectors[ids] -= np.outer(shares * (rate / np.sqrt(squares[ids])), back)
    margin = vectors @ (layer[:, 1] - layer[:, 0])
    return margin, [float(bias[1] - bias[0])]


def score(docs: DataFrame, model: tuple[np.ndarray, list[float]], keep: list[str] | None = None) -> DataFrame:
    """Add `score` (probability of class 1) from the whole text; a NULL text is scored as empty.

    An empty text has no n-grams and gets the probability that the bias alone gives.
    """
    margin, (bias,) = model

    def compute(batch: Texts) -> list[np.ndarray]:
        return [1 / (1 + np.exp(-np.clip(mean_weights(batch, margin) + bias, -40, 40)))]

    return add_columns(docs, [T.StructField("score", T.DoubleType())], compute, keep=keep)


def classify_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """doc_id, held_out, score, predicted for every row of `docs`, repeated rows included.

    Learns `labels.quality` from ids whose crc32 modulo 3 is not 1; the others are held out. A NULL
    id is never learned from and counts as not held out.
    """
    held_out = F.coalesce(remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    model = fit(labelled_sample(docs, labels.where(~held_out), "quality", sample_rows), train)
    scored = score(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

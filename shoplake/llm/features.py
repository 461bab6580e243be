"""Hashed word and character n-grams of texts, and bounded samples of labelled texts to fit on."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.textbatch import Texts, mix, repeated, shingles, texts, totals, words

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
CHARACTER_SIZES = (3, 5)
#: Labelled documents that a model is fitted on at most; they pass through one task.
SAMPLE_ROWS = 6_000


@dataclass
class Family:
    """One kind of n-gram: bucket numbers, and each text's range among them."""

    ids: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def families(batch: Texts) -> list[Family]:
    """Words, word pairs, repetition of word triples, runs of 3 and 5 bytes; case is kept."""
    found = words(batch, lower=False)
    low, high = found.first[:-1], found.first[1:]
    out = [Family(_bucket(found.hash), low, high)]
    pairs = mix(found.hash[:-1] * np.uint64(3) + found.hash[1:]) if len(found.hash) else found.hash
    out.append(Family(_bucket(pairs), low, np.maximum(low, high - 1)))
    # Whether a run of three words occurs again in its text is an n-gram's property like any other.
    runs, at = shingles(found, 3)
    again = repeated(runs, found.text[at])[0]
    first = np.searchsorted(found.text[at], np.arange(len(batch) + 1))
    out.append(Family(again.astype(np.int32), first[:-1], first[1:]))
    for size in CHARACTER_SIZES:
        count = max(0, len(batch.data) - size + 1)
        code = np.full(count, size, dtype=np.uint64)
        for k in range(size):
            code = (code << np.uint64(8)) | batch.data[k : k + count]
        begin = np.minimum(batch.offsets[:-1], count)
        end = np.clip(batch.offsets[1:] - size + 1, begin, count)
        out.append(Family(_bucket(code * np.uint64(0x9E3779B97F4A7C15)), begin, end))
    return out


def mean_weights(batch: Texts, weights: np.ndarray) -> np.ndarray:
    """The mean weight of each text's n-grams; 0 without any."""
    total, count = np.zeros(len(batch)), np.zeros(len(batch))
    for family in families(batch):
        total += totals(weights[family.ids], family.low, family.high)
        count += np.maximum(0, family.high - family.low)
    return total / np.maximum(count, 1)


def bags(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct buckets and their shares of its n-grams."""
    out = []
    for i in range(len(column)):
        found = families(texts(column.slice(i, 1)))
        ids, counts = np.unique(np.concatenate([f.ids[f.low[0] : f.high[0]] for f in found]), return_counts=True)
        out.append((ids, (counts / max(1, counts.sum())).astype(np.float32)))
    return out


def remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id as text, modulo `divisor`: a stable split into folds. NULL for a NULL id."""
    return F.crc32(doc_id.cast("string")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """`doc_id`, `text` and `label` (0 or 1) of up to `rows` labelled documents, by a hash of their id.

    A document with contradictory labels takes the more frequent one, in a tie 1; NULL labels and
    ids count for nothing. Only the chosen ids are broadcast.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("double").alias("label")).dropna()
        .groupBy("doc_id").agg((F.avg("label") >= 0.5).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def fit(sample: DataFrame, train: Callable[[pa.Table], tuple[np.ndarray, list[float]]]) -> tuple[np.ndarray, list[float]]:
    """Run `train` on the whole bounded sample in one task, so that the driver only gets the model.

    `train` returns one float32 weight for each bucket and a few further numbers.
    """
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "label": pa.int32()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches([b.cast(schema) for b in batches], schema)
        weights, numbers = train(table.sort_by([("doc_id", "ascending"), ("text", "ascending")]))
        yield pa.record_batch({"weights": pa.array([weights.astype(np.float32).tobytes()], pa.binary()), "numbers": pa.array([numbers], pa.list_(pa.float64()))})

    found = sample.repartition(1).mapInArrow(run, "weights binary, numbers array<double>").first()
    if found is None:  # an empty sample may have no task at all
        return train(schema.empty_table())
    return np.frombuffer(found["weights"], np.float32), found["numbers"]

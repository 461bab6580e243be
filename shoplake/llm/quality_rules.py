"""Quality rules: plain counts that any document must pass, then a calibrated model's verdict.

The model is a logistic regression on hashed word and character n-grams, fitted on a bounded sample
of labelled documents. A part of the sample that it was not fitted on calibrates its margins into
probabilities, and a document stays if its probability of being good reaches a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplake.llm.features import BUCKETS, SAMPLE_ROWS, bags, fit, labelled_sample, mean_weights
from shoplake.llm.textbatch import SPACE, Texts, add_columns, prefix_hashes, range_hashes, repeated, shingles, totals, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Documents stay from this probability of being good on.
KEEP_FROM = 0.5
#: One labelled document in so many calibrates instead of teaching.
CALIBRATION_SHARE = 4
EPOCHS = 8
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counts(batch: Texts) -> list[np.ndarray]:
    """The columns COUNTS for each text."""
    found = words(batch, lower=False)
    data, low, high = batch.data, batch.offsets[:-1], batch.offsets[1:]
    characters = totals(~SPACE[data] & ((data & 0xC0) != 0x80), low, high)
    # Lines: from each text's start or a newline to the next newline or the text's end.
    newline = np.flatnonzero(data == 10)
    start = np.concatenate([low, newline + 1])
    owner = np.concatenate([np.arange(len(batch)), np.searchsorted(batch.offsets, newline, side="right") - 1])
    order = np.lexsort((start, owner))
    start, owner = start[order], owner[order]
    end = np.where(np.append(owner[1:], -1) == owner, np.append(start[1:], 0) - 1, high[owner])
    has_word = np.searchsorted(found.start, end) > np.searchsorted(found.start, start)
    start, end, owner = start[has_word], end[has_word], owner[has_word]
    later = repeated(range_hashes(prefix_hashes(data), start, end), owner)[1]
    duplicate_lines = np.bincount(owner[later], minlength=len(batch))
    windows, at = shingles(found, 3)
    at = at[repeated(windows, found.text[at])[0]]
    covered = np.zeros(len(found.hash) + 2, dtype=bool)
    for k in range(3):
        covered[at + k] = True
    repeats = totals(covered[: len(found.hash)], found.first[:-1], found.first[1:])
    return [np.diff(found.first).astype(np.int64), characters, totals(SYMBOLS[data], low, high), duplicate_lines.astype(np.int64), repeats]


def train(sample: pa.Table, seed: int = 23) -> tuple[np.ndarray, list[float]]:
    """Weights by bucket, and the slope and intercept that turn a mean weight into log-odds.

    Without examples of both classes every document gets the share of good ones that was seen.
    """
    label = sample.column("label").to_numpy().astype(np.float64)
    rng = np.random.default_rng(seed)
    part = rng.permutation(len(label)) % CALIBRATION_SHARE == 0
    weights = np.zeros(BUCKETS)
    prior = (label.sum() + 1) / (len(label) + 2)
    if min(label[part].sum(), (1 - label[part]).sum(), label[~part].sum(), (1 - label[~part]).sum()) < 1:
        return weights, [0.0, float(np.log(prior / (1 - prior)))]
    documents = bags(sample.column("text").combine_chunks())
    squares, bias = np.full(BUCKETS, 1e-8), float(np.log(prior / (1 - prior)))
    for _ in range(EPOCHS):
        for i in rng.permutation(np.flatnonzero(~part)):
            ids, shares = documents[i]
            error = 1 / (1 + np.exp(-np.clip(shares @ weights[ids] + bias, -30, 30))) - label[i]
            step = error * shares
            squares[ids] += step * step
            weights[ids] -= 0.5 * step / np.sqrt(squares[ids])
            bias -= 0.02 * error
    margins = np.array([documents[i][1] @ weights[documents[i][0]] for i in np.flatnonzero(part)])
    return weights, list(_calibrate(margins, label[part]))


def _calibrate(margins: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """A logistic curve through the margins, by Newton's method with a small ridge."""
    x = np.column_stack([margins, np.ones(len(margins))])
    # Targets a little inside 0 and 1, so that separable margins don't give infinite slopes.
    target = np.where(label > 0, (label.sum() + 1) / (label.sum() + 2), 1 / ((1 - label).sum() + 2))
    fit = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        gradient = x.T @ (p - target) + 1e-3 * fit
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), gradient)
        fit -= step * min(1.0, 4 / max(1e-12, np.abs(step).max()))
    return float(fit[0]), float(fit[1])


def _judge(docs: DataFrame, labels: DataFrame, sample_rows: int) -> Callable[[Texts], list[np.ndarray]]:
    """Fit the model; returns what computes COUNTS, base_failed, good and kept of texts."""
    weights, (slope, intercept) = fit(labelled_sample(docs, labels, "quality", sample_rows), train)

    def compute(batch: Texts) -> list[np.ndarray]:
        found = counts(batch)
        n_words, repeats = found[0], found[4]
        failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * n_words)
        good = 1 / (1 + np.exp(-np.clip(slope * mean_weights(batch, weights) + intercept, -40, 40)))
        return [*found, failed, good, ~failed & (good >= KEEP_FROM)]

    return compute


def apply_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, keep: list[str] | None = None) -> DataFrame:
    """Every row with COUNTS, `base_failed`, `good` (calibrated probability) and `kept`.

    A NULL or empty text has counts of 0 and fails. Repeated rows are judged alike. Texts are read
    whole, in one pass. `keep`: the input's columns to return, all by default; a column that has the
    name of a new one gives way to it.
    """
    fields = [T.StructField(c, T.LongType()) for c in COUNTS]
    fields += [T.StructField("base_failed", T.BooleanType()), T.StructField("good", T.DoubleType()), T.StructField("kept", T.BooleanType())]
    return add_columns(docs, fields, _judge(docs, labels, sample_rows), keep=keep)


def keep_good(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of `docs` that are kept, with their own columns only."""
    judge = _judge(docs, labels, sample_rows)
    verdict = [T.StructField("_kept_by_rules", T.BooleanType())]
    return add_columns(docs, verdict, lambda batch: judge(batch)[-1:]).where("_kept_by_rules").select(*docs.columns)

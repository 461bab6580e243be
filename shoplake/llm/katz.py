"""Score texts with a word model that backs off after Katz.

A word that followed its context in training has its discounted share of what followed there;
Good-Turing estimates from the counts of counts say how much small counts are discounted. The mass
that this frees goes to the words that never followed, in proportion to their probability after the
context without its first word, by a weight for each context that makes all probabilities sum to
exactly 1. Single words come first: their counts plus a half, with one more half for unknown ones.

Written out for a whole text, the recursion is a sum. If no longer n-gram were known, each token
would add the logarithm of its own probability and the weights of the contexts before it. Each
n-gram that is known adds the difference to that. So every n-gram has one number, its value, and
the score of a text is the sum of the values of its n-grams. Counting and scoring are plain
groupings and joins over all n-grams of all words.

Most n-grams are rare, so there are nearly as many as words in the corpus. To shuffle them all at once
would take many times the space of the texts. So the texts are read once for each of a few parts of
the n-grams, and what one part took on disk is freed before the next. What is known of the most frequent
n-grams, a bounded number, is at hand in every task, in training as in scoring. As most words of a text are
frequent ones, few rows are left to shuffle for a join, and none of them has a key that many others share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplake.llm.features import remainder
from shoplake.llm.numbering import stored_for_now
from shoplake.llm.textbatch import Texts, slices, totals, words

#: Words of the longest n-grams.
ORDER = 2
#: Counts above this are reliable and not discounted.
RELIABLE = 5
END = np.uint64(0x2545F4914F6CDD1D)
#: Bytes of text that are worked on at once, few enough for a processor's cache.
PIECE = 1 << 19
#: N-grams that a task counts before it hands them on.
GATHER = 4_000_000
#: Values are whole multiples of this, so that sums don't depend on their order.
UNIT = 2.0**-26
#: Parts of the n-grams that are counted, and that are looked up, one after the other.
COUNTED_PARTS = 2
ASKED_PARTS = 3
#: N-grams whose values every task has at hand, at most, and places in its table of them.
FREQUENT = 1 << 19
PLACES = 1 << 22


class Frequent:
    """Values of frequent n-grams by the low bits of their keys; of those that share a place, one is kept."""

    def __init__(self, keys: np.ndarray, value: np.ndarray, base: np.ndarray):
        at = (keys & np.uint64(PLACES - 1)).astype(np.int64)
        self.keys = ~np.arange(PLACES, dtype=np.uint64)  # no key has these low bits at this place
        self.value, self.base = np.zeros(PLACES, np.int32), np.zeros(PLACES, np.int32)
        self.keys[at] = keys
        kept = self.keys[at] == keys
        self.value[at[kept]], self.base[at[kept]] = value[kept], base[kept]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each key, and whether the key is there."""
        at = (keys & np.uint64(PLACES - 1)).astype(np.int64)
        return at, self.keys[at] == keys


@dataclass
class Model:
    order: int
    #: Training tokens, distinct ones, and the log10 probability of an unknown word.
    tokens: int
    distinct: int
    unknown: float
    #: key, n, value, base for each n-gram: how often it occurs, and in units of UNIT its value and a
    #: single word's own log10 probability.
    values: DataFrame
    #: Keys, values and bases (0 for longer n-grams) of the most frequent ones.
    frequent: tuple[np.ndarray, np.ndarray, np.ndarray]


def _rotation(order: int) -> int:
    return 13 * order


def _tokens(batch: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text's, and where each text begins."""
    found = words(batch)
    first = found.first + np.arange(len(batch) + 1)
    hashes = np.full(first[-1], END, dtype=np.uint64)
    hashes[np.arange(len(found.hash)) + found.text] = found.hash
    return hashes, first


def _ngrams(batch: Texts, order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length n: n, text, key, context and shorter of every n-gram; an end precedes each text.

    `context` is the key of all words but the last, `shorter` of all but the first.
    """
    hashes, first = _tokens(batch)
    text = np.repeat(np.arange(len(batch)), np.diff(first))
    yield 1, text, hashes, np.zeros_like(hashes), np.zeros_like(hashes)
    place, keys = np.arange(len(hashes)) - first[text], hashes
    for n in range(2, order + 1):
        before = np.concatenate([[END], keys[:-1]])
        before[place == 0] = END
        turn = np.uint64(_rotation(n))
        longer = before ^ (keys << turn | keys >> (np.uint64(64) - turn))
        some = place >= n - 2
        yield n, text[some], longer[some], before[some], keys[some]
        keys = longer


def _in_part(keys: np.ndarray, part: int, parts: int) -> np.ndarray:
    """Whether each key is in a part; in SQL, pmod(key, parts) = part."""
    return keys.view(np.int64) % parts == part


def _key(order: int) -> Column:
    """The key of an n-gram from its context and its shorter n-gram, as in `_ngrams`."""
    turn = _rotation(order)
    turned = F.shiftleft("shorter", turn).bitwiseOR(F.shiftrightunsigned("shorter", 64 - turn))
    return F.col("context").bitwiseXOR(turned)


def _counts(docs: DataFrame, order: int, part: int = 0, parts: int = 1) -> DataFrame:
    """How often each n-gram of `order` words occurs: context, shorter, n. For single words `shorter` is the word.

    Only the n-grams of one of `parts` parts are counted; those with the same context are in the same part.
    """

    def count(pieces: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        context, shorter = (np.concatenate(x).view(np.int64) for x in zip(*pieces))
        grams = pa.table({"context": context, "shorter": shorter}).group_by(["context", "shorter"], use_threads=False)
        yield from grams.aggregate([([], "count_all")]).rename_columns(["context", "shorter", "n"]).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, size = [], 0
        for _, batch in slices(batches, "text", PIECE):
            *_, (n, _, keys, context, shorter) = _ngrams(batch, order)
            some = _in_part(context, part, parts)
            pieces.append((context[some], (keys if n == 1 else shorter)[some]))
            size += len(pieces[-1][0])
            if size > GATHER:
                yield from count(pieces)
                pieces, size = [], 0
        if pieces:
            yield from count(pieces)

    rows = docs.select("text").mapInArrow(run, "context long, shorter long, n long")
    return rows.groupBy("context", "shorter").agg(F.sum("n").alias("n"))


def discounts(having: dict[int, int]) -> list[float]:
    """The factor for each count up to RELIABLE; `having[r]` n-grams occur r times.

    Where the counts of counts give no factor between 0 and 1, as in small corpora, half a count is
    taken away.
    """
    having = {r: having.get(r, 0) for r in range(RELIABLE + 2)}
    factors, beyond = [1.0], (RELIABLE + 1) * having[RELIABLE + 1] / max(1, having[1])
    for r in range(1, RELIABLE + 1):
        turing = (r + 1) * having[r + 1] / (r * max(1, having[r]))
        factor = (turing - beyond) / (1 - beyond) if beyond < 1 else 0
        factors.append(factor if 0 < factor < 1 else 1 - 0.5 / r)
    return factors


def _whole(column: Column) -> Column:
    return F.rint(column / UNIT).cast("int")


def _least_frequent(grams: DataFrame) -> int:
    """The least count for which FREQUENT n-grams at most occur as often; twice or more in any case."""
    level = F.floor(F.log2("n") * 16)
    least, size = 1 << 62, 0
    levels = grams.where(F.col("n") > 1).groupBy(level.alias("level")).agg(F.count("*"), F.min("n")).collect()
    for _, more, n in sorted(levels, reverse=True):
        size += more
        if size > FREQUENT:
            break
        least = n
    return least


def _attach(rows: DataFrame, table: DataFrame, on: str, frequent: Column) -> tuple[DataFrame, DataFrame]:
    """`rows` joined with `table` on the column `on`: those that meet its few `frequent` rows, and the others.

    Only the others are shuffled.
    """
    few = F.broadcast(table.where(frequent))
    return rows.join(few, on), rows.join(few, on, "left_anti").join(table.where(~frequent).hint("shuffle_hash"), on)


def _extend(docs: DataFrame, order: int, shorter: DataFrame, keep: list[Column]) -> tuple[DataFrame, DataFrame, list[Callable[[], None]]]:
    """The columns `keep` of the n-grams of `order` words, the weights of their contexts, and what forgets the weights.

    `shorter` has key, n and logp of the n-grams that are one word shorter; `keep` may use key, n, logp and value.
    """
    counted = [stored_for_now(_counts(docs, order, part, COUNTED_PARTS)) for part in range(COUNTED_PARTS)]
    few = reduce(DataFrame.union, [counts for counts, _ in counted]).where(F.col("n") <= RELIABLE + 1).groupBy("n").agg(F.count("*").alias("grams")).collect()
    factors = F.lit(discounts({r["n"]: r["grams"] for r in few}))
    kept = F.col("n") * F.when(F.col("n") > RELIABLE, 1.0).otherwise(F.get(factors, F.least("n", F.lit(RELIABLE)).cast("int")))
    least = _least_frequent(shorter)
    lower = shorter.select(F.col("key").alias("shorter"), F.col("n").alias("of_shorter"), F.col("logp").alias("lower"))
    grams, weights = [], []
    for counts, forget_counts in counted:
        near, far = _attach(counts, lower, "shorter", F.col("of_shorter") >= least)
        far, forget_far = stored_for_now(far.select("context", "shorter", "n", "lower"))
        joined = near.select(*far.columns).union(far)
        sums = joined.groupBy("context").agg(F.sum("n").alias("followed"), F.sum(kept).alias("all_kept"), F.sum(F.pow(F.lit(10.0), "lower")).alias("seen"))
        # Without small counts nothing is freed: then one more word is assumed to have been unseen.
        followed = F.when(F.col("all_kept") < F.col("followed"), F.col("followed")).otherwise(F.col("followed") + 1)
        sums = sums.withColumn("of", followed)
        weights.append(stored_for_now(sums.select("context", "of", F.log10((1 - F.col("all_kept") / F.col("of")) / (1 - F.col("seen"))).alias("weight"))))
        # A context is followed as often as it occurs, at most, so no more contexts than n-grams are frequent.
        near, far = _attach(joined, weights[-1][0], "context", F.col("of") > least)
        longer = near.union(far).select(_key(order).alias("key"), "n", F.log10(kept / F.col("of")).alias("logp"), "weight", "lower")
        longer = longer.withColumn("value", F.col("logp") - F.col("weight") - F.col("lower"))
        grams.append(stored_for_now(longer.select(*keep)))
        forget_counts()
        forget_far()
    return reduce(DataFrame.union, [rows for rows, _ in grams]), reduce(DataFrame.union, [rows for rows, _ in weights]), [forget for _, forget in weights]


def _most_frequent(values: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, values and bases of the most frequent n-grams, FREQUENT at most."""
    chosen = values.where(F.col("n") >= _least_frequent(values))
    table = chosen.select("key", "value", F.coalesce("base", F.lit(0)).alias("base")).toArrow()
    keys, value, base = (table.column(c).to_numpy() for c in ("key", "value", "base"))
    return keys.view(np.uint64), value, base


def train(docs: DataFrame, order: int = ORDER) -> Model:
    """Count all n-grams of up to `order` words of all texts. A NULL text is an empty one."""
    single, _ = stored_for_now(_counts(docs, 1).select(F.col("shorter").alias("key"), "n"))
    tokens, distinct = single.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    share = lambda n: F.log10((n + 0.5) / (tokens + 0.5 * (distinct + 1)))
    logp = share(F.col("n"))
    table = single.select("key", "n", logp.alias("logp"), logp.alias("value"), logp.alias("base"))
    whole = [F.col("key"), F.col("n"), _whole(F.col("value")).alias("value")]
    values = []
    for n in range(2, order + 1):
        last = n == order
        longer, weights, forget = _extend(docs, n, table.select("key", "n", "logp"), whole if last else [F.col(c) for c in ("key", "n", "logp", "value")])
        # A known n-gram is also the context of what follows it.
        context = weights.select(F.col("context").alias("key"), "weight")
        shorter = table.join(context, "key", "left").withColumn("value", F.col("value") + F.coalesce("weight", F.lit(0.0)))
        values.append(stored_for_now(shorter.select(*whole, _whole(F.col("base")).alias("base")))[0])
        table = longer.withColumn("base", F.lit(None).cast("int" if last else "double"))
        for each in forget:
            each()
    if order == 1:
        table = table.select(*whole, _whole(F.col("base")).alias("base"))
    every = reduce(DataFrame.union, [*values, table])
    unknown = float(np.log10(0.5 / (tokens + 0.5 * (distinct + 1))))
    return Model(order, int(tokens), int(distinct), unknown, every, _most_frequent(every))


def _asked(docs: DataFrame, model: Model, part: int) -> DataFrame:
    """id, key: every occurrence of an n-gram of one part that isn't among the most frequent."""
    order, frequent = model.order, model.frequent

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Frequent(*frequent)
        for batch, content in slices(batches, "text", PIECE):
            ids = batch.column("id").to_numpy()
            for _, text, keys, _, _ in _ngrams(content, order):
                some = np.flatnonzero(_in_part(keys, part, ASKED_PARTS))
                some = some[~table.find(keys[some])[1]]
                yield pa.record_batch({"id": ids[text[some]], "key": keys[some].view(np.int64)})

    return docs.select("id", "text").mapInArrow(run, "id long, key long")


def _at_hand(docs: DataFrame, model: Model) -> DataFrame:
    """id, doc_id, n_tokens of every text; known, base and value add up what its most frequent n-grams give."""
    order, frequent = model.order, model.frequent

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Frequent(*frequent)
        for batch, content in slices(batches, "text", PIECE):
            known, base, value = np.zeros((3, len(content)), np.int64)
            for n, text, keys, _, _ in _ngrams(content, order):
                first = np.searchsorted(text, np.arange(len(content) + 1))
                at, there = table.find(keys)
                add = lambda x: totals(np.where(there, x, 0), first[:-1], first[1:])
                value += add(table.value[at])
                if n == 1:
                    n_tokens = np.diff(first)
                    known, base = add(1), add(table.base[at])
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("doc_id"), *map(pa.array, (n_tokens, known, base, value))], ["id", "doc_id", "n_tokens", "known", "base", "value"])

    return docs.select("id", "doc_id", "text").mapInArrow(run, f"id long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, known long, base long, value long")


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score for every row; a NULL text has its end only.

    `score` is the model's log10 probability of the text and its end. `base_score` adds up
    log10((c + 0.5) / (N + 0.5 (V + 1))) over the tokens, c being a token's training count, N all
    training tokens and V the distinct ones; `n_known` counts tokens with c > 0.
    """
    # Rows are told apart by what they hold, as they may come in another order for the next part.
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("id"))
    found = []
    for part in range(ASKED_PARTS):
        values = model.values.where(F.pmod("key", F.lit(ASKED_PARTS)) == part)
        sums = _asked(docs, model, part).join(values.hint("shuffle_hash"), "key").groupBy("id").agg(F.count("base").alias("known"), F.sum("base").alias("base"), F.sum("value").alias("value"))
        found.append(stored_for_now(sums)[0])
    joined = reduce(DataFrame.union, found).groupBy("id").agg(*(F.sum(c).alias(f"more_{c}") for c in ("known", "base", "value")))
    rows = _at_hand(docs, model).withColumn("copies", F.count("*").over(W.partitionBy("id"))).join(joined, "id", "left")
    # Equal rows have added to the same sums, each the same.
    total = lambda c: F.col(c) + F.coalesce(F.expr(f"more_{c} div copies"), F.lit(0))
    rows = rows.select("doc_id", "n_tokens", total("known").alias("n_known"), total("base").alias("base"), total("value").alias("value"))
    unknown = (F.col("n_tokens") - F.col("n_known")) * F.lit(round(model.unknown / UNIT)).cast("long")
    return rows.select("doc_id", "n_tokens", "n_known", ((F.col("base") + unknown) * UNIT).alias("base_score"), ((F.col("value") + unknown) * UNIT).alias("score"))


def score_held_out(docs: DataFrame) -> DataFrame:
    """Train on the ids whose crc32 modulo 5 isn't 1 (NULL too) and score all documents."""
    held_out = F.coalesce(remainder(F.col("doc_id"), 5) == 1, F.lit(False))
    model = train(docs.where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")

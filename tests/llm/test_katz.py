"""The back-off model against a plain recursive one on short made-up texts."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from shoplake.llm import katz
from shoplake.session import shared_dir

START = None  # an end stands before and behind each text


def made_up_texts(seed: int, n: int) -> list[str | None]:
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(30)]
    weights = [1 / (k + 1) for k in range(30)]
    return [None, "", " \n", "W1 w1 W1", *(" ".join(rng.choices(words, weights, k=rng.randint(1, 25))) for _ in range(n))]


def tokens(text: str | None) -> list:
    return [*(text or "").lower().split(), START]


class Plain:
    """P(word | history), defined by recursion."""

    def __init__(self, texts: list, order: int):
        self.counts = [Counter() for _ in range(order + 1)]
        for text in texts:
            row = [START, *tokens(text)]
            for at in range(1, len(row)):
                for n in range(1, order + 1):
                    if at - n + 1 >= 0:
                        self.counts[n][tuple(row[at - n + 1 : at + 1])] += 1
        self.order, self.total = order, sum(self.counts[1].values())
        self.factors = [None, None, *(katz.discounts(Counter(c.values())) for c in self.counts[2:])]
        self.followers = defaultdict(dict)
        for n in range(2, order + 1):
            for gram, count in self.counts[n].items():
                self.followers[gram[:-1]][gram[-1]] = count

    def chance(self, word, history: tuple) -> float:
        if not history:
            return (self.counts[1][word,] + 0.5) / (self.total + 0.5 * (len(self.counts[1]) + 1))
        seen = self.followers.get(history)
        if not seen:
            return self.chance(word, history[1:])
        kept = {w: n * (self.factors[len(history) + 1][n] if n <= katz.RELIABLE else 1) for w, n in seen.items()}
        of = sum(seen.values()) + (sum(kept.values()) >= sum(seen.values()))
        if word in kept:
            return kept[word] / of
        left = 1 - sum(self.chance(w, history[1:]) for w in seen)
        return (1 - sum(kept.values()) / of) / left * self.chance(word, history[1:])

    def score(self, text) -> float:
        row = [START, *tokens(text)]
        return sum(math.log10(self.chance(row[at], tuple(row[max(0, at - self.order + 1) : at]))) for at in range(1, len(row)))


@pytest.mark.parametrize("frequent", [40, katz.FREQUENT])
@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_the_recursion(spark, monkeypatch, order, frequent):
    monkeypatch.setattr(katz, "FREQUENT", frequent)
    training, others = made_up_texts(1, 60), [*made_up_texts(2, 30), "w1 never-seen w2", "never-seen"]
    plain = Plain(training, order)
    for history in [(START,), ("w1",), ("w0", "w0")][:order]:
        known = [w for (w,) in plain.counts[1]]
        assert sum(plain.chance(w, history) for w in [*known, "unknown"]) == pytest.approx(1)
    table = lambda rows: spark.createDataFrame([*enumerate(rows)], "doc_id long, text string").repartition(3)
    model = katz.train(table(training), order)
    assert (model.tokens, model.distinct) == (plain.total, len(plain.counts[1]))
    got = {r["doc_id"]: r for r in katz.score(table(others), model).collect()}
    assert len(got) == len(others)
    for k, text in enumerate(others):
        assert got[k]["score"] == pytest.approx(plain.score(text), abs=1e-5), text
        assert got[k]["base_score"] == pytest.approx(sum(math.log10(plain.chance(w, ())) for w in tokens(text)), abs=1e-5)
        assert got[k]["n_tokens"] == len(tokens(text)) and got[k]["n_known"] == sum((w,) in plain.counts[1] for w in tokens(text))


def test_repeated_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "c"), (None, "a")], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_tokens"]) for r in katz.score_held_out(rows).collect())
    assert got == [(0, 2), (1, 2), (1, 3), (1, 3)]
    assert katz.score_held_out(rows.limit(0)).collect() == []


def test_training_leaves_each_pair_on_disk_once(spark):
    folder = Path(shared_dir(spark).removeprefix("file:"))
    before = set(folder.glob("rows-*"))
    texts = made_up_texts(3, 100)
    katz.train(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    pairs = len(Plain(texts, 2).counts[2])
    left = sum(spark.read.parquet(str(path)).count() for path in set(folder.glob("rows-*")) - before)
    assert pairs <= left < 2 * pairs


def test_texts_are_read_seven_times_at_most(spark):
    texts, read = made_up_texts(4, 50), spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    docs = rows.mapInArrow(watched, rows.schema)
    assert len(katz.score(docs, katz.train(docs)).collect()) == len(texts)
    assert read.value <= 7 * len(texts)

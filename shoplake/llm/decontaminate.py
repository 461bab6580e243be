"""Find benchmark items inside documents by MinHash containment, verified exactly.

Both sides are sets of 5-word shingles. An item's minimum under a random order of shingles lies in
a document with the probability that the document contains the item's shingles, however long the
document is; a symmetric signature of the document would lose a short item among its own shingles.
So each item is represented by its minima under several orders, as many as its size class needs,
and every document's shingles are looked up among them. Items found this way are verified by exact
shingle containment. At a containment of 0.8 an item is missed with probability below 10^-8.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.textbatch import Texts, add_columns, free_name, mix, shingles, texts, words
from shoplake.session import cut_lineage

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Minima by size class: items up to that many shingles. Small classes keep every shingle.
MINIMA = ((8, None), (64, 12), (1 << 62, 16))
#: Items whose shingles are sent to the executors at once; more items take more passes.
ITEMS_AT_ONCE = 50_000
FILTER_BITS = 22


@dataclass
class Items:
    """Shingles of item i: `shingles[first[i]:first[i + 1]]`; `minima` is sorted, `owner` by it."""

    ids: np.ndarray
    shingles: np.ndarray
    first: np.ndarray
    minima: np.ndarray
    owner: np.ndarray
    filter: np.ndarray


def _index(items: pa.Table) -> Items:
    ids, sets, minima, owner = [], [], [], []
    batch = texts(items.column("text"))
    found = words(batch)
    hashes, at = shingles(found, SHINGLE_WORDS)
    text = found.text[at]
    for i, item in enumerate(items.column("item_id").to_pylist()):
        own = np.unique(hashes[np.searchsorted(text, i) : np.searchsorted(text, i + 1)])
        if not len(own):
            continue
        orders = next(n for size, n in MINIMA if len(own) <= size)
        least = own if orders is None else np.unique([own[np.argmin(mix(own ^ mix(np.array([k + 1], np.uint64))))] for k in range(orders)])
        minima.append(least)
        owner.append(np.full(len(least), len(ids)))
        ids.append(item)
        sets.append(own)
    join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
    minima, owner = join(minima, np.uint64), join(owner, np.int64)
    order = np.argsort(minima, kind="stable")
    bits = np.zeros(1 << FILTER_BITS, dtype=bool)
    bits[minima >> np.uint64(64 - FILTER_BITS)] = True
    return Items(np.array(ids, np.int64), join(sets, np.uint64), np.cumsum([0, *map(len, sets)]), minima[order], owner[order], bits)


def _search(batch: Texts, items: Items) -> list[list[int]]:
    found = words(batch)
    hashes, at = shingles(found, SHINGLE_WORDS)
    text = found.text[at]
    near = np.flatnonzero(items.filter[hashes >> np.uint64(64 - FILTER_BITS)])
    low = np.searchsorted(items.minima, hashes[near])
    high = np.searchsorted(items.minima, hashes[near], side="right")
    pairs = {(int(text[i]), int(items.owner[k])) for i, a, b in zip(near, low, high, strict=True) for k in range(a, b)}
    out: list[list[int]] = [[] for _ in range(len(batch))]
    sets: dict[int, np.ndarray] = {}
    for document, item in sorted(pairs):
        if document not in sets:
            sets = {document: hashes[np.searchsorted(text, document) : np.searchsorted(text, document + 1)]}
        own = items.shingles[items.first[item] : items.first[item + 1]]
        if np.isin(own, sets[document]).sum() >= CONTAINMENT * len(own):
            out[document].append(int(items.ids[item]))
    return out


def _blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna()
    count = 1 + items.count() // ITEMS_AT_ONCE
    for k in range(count):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).toArrow()


def find_items(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every row of `docs` with `items`: sorted ids of the benchmark items that its text contains.

    An item is contained if 80 % of its distinct 5-word shingles (A-Z in lower case) occur in the
    text. Items of fewer than five words, NULL texts and items with a NULL id match nothing. An
    item id that repeats is listed once.
    """
    kind = T.ArrayType(T.LongType())
    result, all_found = docs, free_name("_items", docs.columns)
    for k, block in enumerate(_blocks(benchmark)):
        items = _index(block)
        compute = lambda batch, items=items: [pa.array(_search(batch, items), pa.list_(pa.int64()))]
        columns = None if keep is None else [*keep, *(["text"] if "text" not in keep else []), *([all_found] if k else [])]
        found = add_columns(cut_lineage(result) if k else result, [T.StructField("items", kind)], compute, keep=columns)
        result = found.withColumn(all_found, F.concat(all_found, "items") if k else F.col("items"))
    listed = F.array_sort(F.array_distinct(all_found))
    return result.select(*(c for c in (keep or docs.columns) if c != "items"), listed.alias("items"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that contain no benchmark item."""
    own = free_name("_own_items", docs.columns)
    found = find_items(docs.withColumnRenamed("items", own), benchmark)
    return found.where(F.size("items") == 0).drop("items").withColumnRenamed(own, "items").select(*docs.columns)

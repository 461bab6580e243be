"""Exact Jaccard join of documents on word n-grams, by prefix trees.

1. Documents with equal n-gram sets form one class; only classes are compared.
2. N-grams have one global order: those with most letters first, which are the rarest. Two similar
   sets share n-grams among the first ones of each (the prefix), so only classes that share one
   there can be similar. Prefixes are longer than need be by some slack, and similar classes share
   more n-grams there than the slack: a class whose prefix has fewer n-grams in common with any
   others is done, and a class may leave out as many n-grams that very many classes have and still
   meets every similar one.
3. Classes that share a prefix n-gram meet in the block of the least class that has it. The many
   n-grams shared by near copies lead to the same few blocks.
4. In a block, the ordered sets are put into a prefix tree. A set walks down the tree, sums up its
   overlap with each shared piece once, and leaves a branch when the remaining lengths can't reach
   the similarity any more, or when all sets below are known to be in its component already.
5. The links found join the components. All links between different sets are reflected in them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.components import connected_components
from shoplake.llm.textbatch import Texts, add_columns, free_name, mix, shingles, texts, words
from shoplake.session import cut_lineage

#: N-grams in the prefixes of more classes than this may be left out within the slack.
COMMON = 64
#: Classes that meet in one task at most; larger blocks are compared piece by piece.
BLOCK_CLASSES = 4_000


def _sets(batch: Texts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams of each text in the global order, each text's range, and a key per set.

    An n-gram is a number: 255 less its length in bytes, without white space, then 56 bits of hash.

    A text of fewer than `size` words has all its words as one n-gram, an empty one has none.
    """
    found = words(batch)
    hashes, at = shingles(found, size)
    text = found.text[at]
    letters = np.concatenate([[0], np.cumsum(found.end - found.start)])
    ranked = lambda hashes, first, last: (hashes >> np.uint64(8)) | ((255 - np.minimum(letters[last] - letters[first], 255)).astype(np.uint64) << np.uint64(56))
    hashes = ranked(hashes, at, at + size)
    counts = np.diff(found.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = [mix(np.bitwise_xor.reduce(mix(found.hash[a:b] + np.arange(1, b - a + 1, dtype=np.uint64)), keepdims=True))[0] for a, b in zip(found.first[short], found.first[short + 1], strict=True)]
        hashes = np.append(hashes, ranked(np.array(whole, np.uint64), found.first[short], found.first[short + 1]))
        text = np.append(text, short)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    first = np.searchsorted(text, np.arange(len(batch) + 1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(size)), dtype=np.uint64)])
    return hashes, first, mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))


def _slack(n: np.ndarray) -> np.ndarray:
    """N-grams by which a prefix is longer than need be."""
    return 2 + n // 20


def _prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """n_shingles, item (key of the set) and prefix for each row, with all its columns but the text."""

    def compute(batch: Texts) -> list:
        hashes, first, keys = _sets(batch, size)
        n = np.diff(first)
        length = np.minimum(n, n - -(-percent * n // 100) + 1 + _slack(n))
        chosen = np.arange(len(hashes)) - np.repeat(first[:-1], n) < np.repeat(length, n)
        offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
        return [n.astype(np.int64), keys.view(np.int64), pa.ListArray.from_arrays(offsets, hashes[chosen].view(np.int64))]

    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("item", T.LongType()), T.StructField("prefix", T.ArrayType(T.LongType()))]
    return add_columns(docs, fields, compute, keep=[c for c in docs.columns if c != "text"])


def _blocks(classes: DataFrame, percent: int) -> DataFrame:
    """item, doc_id, block: where each class has to be compared."""
    common = F.col("n") > COMMON
    tokens = classes.select("item", F.explode("prefix").alias("shingle"))
    group = W.partitionBy("shingle")
    shared = tokens.select("item", F.count("*").over(group).alias("n"), F.min("item").over(group).alias("block")).where("n > 1")
    met = shared.groupBy("item").agg(
        F.count("*").alias("n_shared"), F.sum(common.cast("int")).alias("n_common"), F.collect_set(F.when(common, F.col("block"))).alias("of_common"), F.collect_set(F.when(~common, F.col("block"))).alias("of_rare"),
    )
    # The least slack of any similar class, which may be smaller.
    slack = F.floor(F.col("n_shingles") * percent / 2000) + 2
    blocks = F.when(F.col("n_common") > slack, F.array_union("of_rare", "of_common")).otherwise(F.col("of_rare"))
    placed = cut_lineage(classes.select("item", "doc_id", "n_shingles").join(met, "item").where(F.col("n_shared") > slack).select("item", "doc_id", F.explode(blocks).alias("block")))
    # A block of k pieces is compared as k (k + 1) / 2 pairs of pieces; nearly all have one.
    sizes = cut_lineage(placed.groupBy("block").agg((F.floor((F.count("*") - 1) / BLOCK_CLASSES) + 1).alias("pieces"), F.count("*").alias("n")).where("n > 1"))
    own = F.pmod(F.xxhash64("item"), F.col("pieces"))
    dealt = placed.join(sizes.withColumnRenamed("block", "_block"), F.col("block") == F.col("_block"))
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
    return dealt.select("item", "doc_id", F.xxhash64("block", F.least("own", "other"), F.greatest("own", "other")).alias("block"))


@dataclass
class Node:
    """A piece of one or more ordered sets; `depth` n-grams precede it, `item` is any set below."""

    piece: np.ndarray
    depth: int
    item: int
    least: int
    most: int
    children: dict[int, Node] = field(default_factory=dict)
    #: Sets that end with this piece.
    ends: list[int] = field(default_factory=list)
    #: All sets below are in one component; components only grow, so this stays true.
    one: bool = True


class PrefixTree:
    """Sets inserted one by one; each is linked with the components of similar earlier ones.

    With `weigh`, every similar pair is visited: it returns what the pair (item, other) counts, and
    `similar` adds that up for both.
    """

    def __init__(self, vocabulary: int, percent: int, weigh: Callable[[int, int], tuple[int, int]] | None = None) -> None:
        self.root = Node(np.zeros(0, np.int64), 0, -1, 1 << 60, 0)
        self.has = np.zeros(vocabulary, dtype=bool)
        self.percent = percent
        self.parent: list[int] = []
        self.links: list[tuple[int, int]] = []
        self.weigh = weigh
        self.similar: list[int] = []

    def find(self, item: int) -> int:
        while self.parent[item] != item:
            self.parent[item] = item = self.parent[self.parent[item]]
        return item

    def _united(self, node: Node) -> bool:
        if not node.one:
            below = [*node.ends, *(c.item for c in node.children.values())]
            node.one = all(c.one for c in node.children.values()) and len({self.find(i) for i in below}) == 1
        return node.one

    def add(self, ordered: np.ndarray) -> None:
        item = len(self.parent)
        self.parent.append(item)
        self.similar.append(0)
        self.has[ordered] = True
        self._walk(item, ordered)
        self.has[ordered] = False
        self._insert(item, ordered)

    def _walk(self, item: int, own: np.ndarray) -> None:
        stack = [(child, 0) for child in self.root.children.values()]
        while stack:
            node, overlap = stack.pop()
            if self.weigh is None and self._united(node) and self.find(node.item) == self.find(item):
                continue
            overlap += int(np.count_nonzero(self.has[node.piece]))
            depth = node.depth + len(node.piece)
            for other in node.ends:
                if 100 * overlap < self.percent * (len(own) + depth - overlap):
                    continue
                if self.weigh is not None:
                    more, back = self.weigh(item, other)
                    self.similar[item] += more
                    self.similar[other] += back
                if self.find(other) != self.find(item):
                    self.links.append((item, other))
                    self.parent[self.find(other)] = self.find(item)
            if node.children:
                # What either set still has after this piece bounds the overlap to come.
                rest = len(own) - int(np.searchsorted(own, node.piece[-1], side="right"))
                best = overlap + min(rest, node.most - depth)
                if 100 * best >= self.percent * (len(own) + max(node.least, best) - best):
                    stack += [(child, overlap) for child in node.children.values()]

    def _insert(self, item: int, own: np.ndarray) -> None:
        node, at, n = self.root, 0, len(own)
        while True:
            node.least, node.most = min(node.least, n), max(node.most, n)
            child = node.children.get(int(own[at])) if at < n else None
            if at == n:
                node.ends.append(item)
                node.one = False
                return
            if node is not self.root:
                node.one = False
            if child is None:
                node.children[int(own[at])] = Node(own[at:], at, item, n, n, ends=[item])
                return
            length = min(len(child.piece), n - at)
            differ = np.flatnonzero(child.piece[:length] != own[at : at + length])
            same = int(differ[0]) if len(differ) else length
            if same < len(child.piece):
                upper = Node(child.piece[:same], at, child.item, child.least, child.most, {int(child.piece[same]): child}, one=child.one)
                child.piece, child.depth = child.piece[same:], at + same
                node.children[int(own[at])] = upper
                child = upper
            node, at = child, at + same


def _compare(size: int, percent: int, count: bool):
    """Links within one block, enough to connect what is connected there.

    If asked to `count`, also one row for each class with the documents `n` in classes similar to it.
    A pair that meets in several blocks counts in the least of them.
    """

    def run(block: pa.Table) -> pa.Table:
        a, b, n = [], [], []
        if block.num_rows > 1:
            items = block.column("item").to_numpy()
            hashes, first, keys = _sets(texts(block.column("text")), size)
            # A repeated doc_id also brings texts of other classes; each class is wanted once.
            _, rows = np.unique(items, return_index=True)
            wanted = np.flatnonzero(keys.view(np.int64) == items)
            rows = wanted[np.unique(items[wanted], return_index=True)[1]]
            vocabulary, numbers = np.unique(hashes, return_inverse=True)
            weigh = None
            if count:
                here = block.column("block")[0].as_py()
                documents = block.column("documents").to_numpy()[rows].tolist()
                blocks = [set(x) for x in block.column("blocks").take(pa.array(rows)).to_pylist()]
                weigh = lambda i, j: (documents[j], documents[i]) if min(blocks[i] & blocks[j]) == here else (0, 0)
            tree = PrefixTree(len(vocabulary), percent, weigh)
            for row in rows:
                tree.add(numbers[first[row] : first[row + 1]])
            a, b = [items[rows[i]] for i, _ in tree.links], [items[rows[j]] for _, j in tree.links]
            n = [None] * len(a)
            if count:
                found = [k for k, similar in enumerate(tree.similar) if similar]
                a, b, n = a + [items[rows[k]] for k in found], b + [None] * len(found), n + [tree.similar[k] for k in found]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "n": pa.array(n, pa.int64())})

    return run


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, count: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, n_shingles, component_id and n_links for every row of `docs` (doc_id, text), and its columns `keep`.

    Two documents are linked if their sets of `size`-word n-grams (A-Z in lower case) have a Jaccard
    similarity of `percent` or more; component_id is the least doc_id reachable over links, a
    document's own at least. Texts without words, NULL ones too, are linked with nothing. Repeated
    rows keep their number; rows with a NULL doc_id are counted but belong to no component.

    n_links is the number of other documents that a document is linked to, NULL without a doc_id. Every
    similar pair is visited for it; without `count` the column is left out, and pairs that are connected
    already are skipped.
    """
    rows = cut_lineage(_prefixes(docs.select("doc_id", "text", *keep), size, percent))
    classes = rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("item").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("prefix").alias("prefix"))
    classes = cut_lineage(classes)
    met = _blocks(classes, percent)
    columns = ["block", "item"]
    if count:
        documents = cut_lineage(rows.where("n_shingles > 0 AND doc_id IS NOT NULL").select("item", "doc_id").distinct().groupBy("item").agg(F.count("*").alias("documents")))
        met = cut_lineage(met)
        met = met.join(met.groupBy("item").agg(F.collect_set("block").alias("blocks")), "item").join(documents, "item")
        columns += ["blocks", "documents"]
    sets = met.join(docs.select("doc_id", "text"), "doc_id").select(*columns, "text")
    found = cut_lineage(sets.groupBy("block").applyInArrow(_compare(size, percent, count), "a long, b long, n long"))
    links = found.where("b IS NOT NULL").select("a", "b")
    # Classes are joined by their keys, as different texts may share a doc_id; a component is then
    # named by the least doc_id of its classes, which is the least of their documents.
    names = classes.select("item", F.col("doc_id").alias("name"))
    others = connected_components(links)
    members = others.union(others.select("component", "component").distinct())  # the least one itself
    components = names.join(members, F.col("item") == F.col("node"))
    named = components.groupBy("component").agg(F.min("name").alias("least"))
    linked = components.join(cut_lineage(named), "component").select(F.col("item").alias("_item"), "least")
    labels = names.join(linked, F.col("item") == F.col("_item"), "left").select(F.col("item").alias("_item"), F.coalesce("least", "name").alias("component"))
    if count:
        similar = found.where("n IS NOT NULL").groupBy(F.col("a").alias("_item")).agg(F.sum("n").alias("n"))
        labels = labels.join(documents.withColumnRenamed("item", "_item"), "_item").join(similar, "_item", "left")
        labels = labels.select("_item", "component", (F.col("documents") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
    joined = rows.join(cut_lineage(labels), (F.col("item") == F.col("_item")) & (F.col("n_shingles") > 0), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    links_of = [F.when(F.col("doc_id").isNotNull(), F.coalesce("n_links", F.lit(0))).alias("n_links")] if count else []
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), *links_of, *keep)


def drop_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of similar ones: that with the least doc_id, once.

    Different texts that share a doc_id are told apart by a hash of the text, so none goes because of
    another. Rows with a NULL doc_id can't be compared by id and all stay.
    """
    content = free_name("_content", docs.columns)
    keyed = docs.withColumn(content, F.xxhash64("text"))
    groups = similar_groups(keyed, size, percent, count=False, keep=(content,))
    dropped = groups.where("doc_id <> component_id").select("doc_id", content).distinct()
    kept = keyed.where("doc_id IS NOT NULL").join(dropped, ["doc_id", content], "left_anti").dropDuplicates(["doc_id", content])
    return kept.select(*docs.columns).union(docs.where("doc_id IS NULL"))

"""A Merkle manifest of a dataset: digests that prove each row, up to one root for all.

Rows are the leaves of one tree for each group; the groups' roots are the leaves of the top tree.
Two consecutive nodes become one, a last single node one by itself, until one is left.

The trees are persistent: a row that changed makes a new version, which copies the row's ancestors
and shares all other nodes. Work goes by aligned blocks of 2**BLOCK_LEVELS nodes, so that no task
sees a whole tree. Blocks hand their roots upwards until one node is left; then each block gets the
path from its root to the top, and its versions go on along that path without their block.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.numbering import number_in_groups, stored

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_LEVELS = 12
#: Siblings of a node and of its ancestors, one entry a level; the side without a sibling is empty.
PATH = "array<struct<left: string, right: string>>"
NODE = "tree long, place long, of long, digest string"


def leaf(values: dict[str, str]) -> Column:
    """Digest of a row: each value with its length in bytes before it, `-` for NULL.

    `values` maps the manifest's columns to the columns that hold them.
    """
    texts = [F.col(values.get(c, c)).cast("string") for c in COLUMNS]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def join_nodes(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


class Block:
    """All nodes over a run of up to 2**`most` consecutive nodes of a tree of `of` nodes."""

    def __init__(self, digests: list[str], of: int, most: int):
        self.levels = [digests]
        for _ in range(min(most, (of - 1).bit_length())):
            below = self.levels[-1]
            self.levels.append([join_nodes(*below[k : k + 2]) for k in range(0, len(below), 2)])

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def path(self, at: int) -> list[tuple[str, str]]:
        """(left, right) siblings of node `at` and of its ancestors below the block's root."""
        out = []
        for nodes in self.levels[:-1]:
            out.append((nodes[at - 1], "") if at % 2 else ("", nodes[at + 1] if at + 1 < len(nodes) else ""))
            at //= 2
        return out


def new_version(digest: str, path: list[tuple[str, str]]) -> list[str]:
    """The nodes that a version copies: the ancestors of a leaf that now has `digest`, root last."""
    out = []
    for left, right in path:
        digest = join_nodes(left, digest, right)
        out.append(digest)
    return out


def _read(block: pa.Table) -> dict[str, list]:
    return block.sort_by("place").to_pydict()


def _block_of(place: str = "place") -> Column:
    return F.shiftright(place, BLOCK_LEVELS)


def _roots_of_blocks(nodes: DataFrame) -> DataFrame:
    def root(block: pa.Table) -> pa.Table:
        rows = _read(block)
        of = rows["of"][0]
        row = {"tree": rows["tree"][0], "place": rows["place"][0] >> BLOCK_LEVELS, "of": -(-of >> BLOCK_LEVELS), "digest": Block(rows["digest"], of, BLOCK_LEVELS).root}
        return pa.Table.from_pylist([row])

    return nodes.select("tree", "place", "of", "digest").groupBy("tree", _block_of()).applyInArrow(root, NODE)


def _floors(nodes: DataFrame) -> list[DataFrame]:
    """`nodes`, the roots of its blocks, the roots of their blocks and so on up to one node a tree."""
    out = [nodes]
    while (out[-1].agg(F.max("of")).first()[0] or 0) > 1:
        out.append(stored(_roots_of_blocks(out[-1])))
    return out


def _descend(floors: list[DataFrame], above: DataFrame) -> DataFrame:
    """For the roots of the lowest floor's blocks: tree, place, path to the top root and subroot.

    `above` has these columns for the nodes of the highest floor.
    """

    def extend(nodes: pa.Table, upper: pa.Table) -> pa.Table:
        rows, (top,) = _read(nodes), upper.to_pylist()
        block, beyond = Block(rows["digest"], rows["of"][0], BLOCK_LEVELS), [(p["left"], p["right"]) for p in top["path"]]
        paths = [[{"left": a, "right": b} for a, b in block.path(k) + beyond] for k in range(len(rows["place"]))]
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({"tree": rows["tree"], "place": rows["place"], "path": pa.array(paths, kind), "subroot": pa.array([top["subroot"]] * len(paths), pa.string())})

    for nodes in reversed(floors[1:-1]):
        above = nodes.groupBy("tree", _block_of()).cogroup(above.groupBy("tree", "place")).applyInArrow(extend, f"tree long, place long, path {PATH}, subroot string")
    return above


def check_rows(docs: DataFrame, received: dict[str, str], group: str = "lang", order: str = "doc_id") -> DataFrame:
    """Check rows as they were received against the manifest of `docs`.

    `received` names the columns that hold received values, where those may differ from the
    manifest's. The result has one row for each of `docs`:

    - `order` column, leaf, subroot (of its group), root
    - proof: array of the siblings from the leaf to the root, those before a node first
    - copied: the nodes of the version that the received row makes; empty if it's unchanged
    - folded_root: the root that the received row and the proof lead to; verified: is it `root`?

    Groups come in byte order, NULL first; leaves by `order`, NULL first, then by digest, so repeated
    rows may swap their proofs. A table of one row has its leaf as root; an empty one has no rows.
    """
    own = leaf({})
    changed = F.lit(False)
    for name, column in received.items():
        changed = changed | ~F.col(name).eqNullSafe(F.col(column))
    rows = docs.select(F.col(group).alias("group"), F.col(order).alias("key"), own.alias("digest"), F.when(changed, leaf(received)).alias("received"))
    numbered = number_in_groups(stored(rows), "group", ["key", "digest"]).withColumnRenamed("group_place", "tree")
    leaves = stored(numbered.select("tree", "place", "of", "key", "digest", "received", "groups"))
    floors = _floors(leaves)
    of_group = leaves.where("place = 0").select("tree", "groups")
    subroots = floors[-1].select("tree", "digest").join(of_group, "tree").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("groups").alias("of"), "digest")
    top = _floors(stored(subroots))
    root = (top[-1].select("digest").first() or [None])[0]
    start = top[-1].select("tree", "place", F.array().cast(PATH).alias("path"), F.lit("").alias("subroot"))
    # The top tree's lowest floor is itself wanted here, not only its blocks' roots.
    above = _descend([None, *top], start).join(top[0].select("place", F.col("digest").alias("_digest")), "place")
    above = above.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("_digest").alias("subroot"))
    above = _descend(floors, stored(above))
    key = docs.schema[order].dataType.simpleString()

    def prove(nodes: pa.Table, upper: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        rows, (end,) = nodes.drop_columns("key").to_pydict(), upper.to_pylist()
        block, beyond = Block(rows["digest"], rows["of"][0], BLOCK_LEVELS), [(p["left"], p["right"]) for p in end["path"]]
        proofs, copies, folded = [], [], []
        for k, (digest, arrived) in enumerate(zip(rows["digest"], rows["received"], strict=True)):
            path = block.path(k) + beyond
            version = new_version(arrived or digest, path)
            proofs.append([left or right for left, right in path if left or right])
            copies.append(version if arrived else [])
            folded.append(version[-1] if version else arrived or digest)
        text = pa.list_(pa.string())
        return pa.table({"key": nodes.column("key"), "leaf": rows["digest"], "subroot": pa.array([end["subroot"]] * len(folded), pa.string()), "proof": pa.array(proofs, text), "copied": pa.array(copies, text), "folded_root": folded})

    proved = leaves.groupBy("tree", _block_of()).cogroup(above.groupBy("tree", "place")).applyInArrow(
        prove, f"key {key}, leaf string, subroot string, proof array<string>, copied array<string>, folded_root string")
    root_of_all = F.lit(root).cast("string")
    return proved.select(F.col("key").alias(order), "leaf", "subroot", root_of_all.alias("root"), "proof", "copied", "folded_root", (F.col("folded_root") == root_of_all).alias("verified"))


def check_digests(docs: DataFrame, received: dict[str, str]) -> DataFrame:
    """`check_rows` with a digest of each proof in its place."""
    checked = check_rows(docs, received)
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"), "folded_root", "verified")

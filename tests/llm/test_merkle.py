"""The manifest against a plain version, with odd rows, small blocks and hardly any groups."""

import hashlib

import pytest

from shoplake.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, arrived long, digest int"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(doc_id, text, lang, source, n_chars) -> str:
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    return h(*map(value, (doc_id, source, lang, n_chars, text)))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf its siblings from below."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, k in zip(proofs, at, strict=True):
            proof += nodes[k ^ 1 : (k ^ 1) + 1]
        at = [k // 2 for k in at]
        nodes = [h(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], proofs


def made_up_rows(n: int) -> list[tuple]:
    langs = ["en", "en", "en", None, "é", "zz", "en"]
    rows = [(i, None if i % 11 == 0 else f"ü{i}" * (i % 5), langs[i % 7], None if i % 3 else "web", None if i % 13 == 0 else i, 0, 1) for i in range(n)]
    return [(*r[:5], r[4] if r[0] % 4 or r[4] is None else r[4] + 1, 1) for r in rows]


@pytest.mark.parametrize(("n", "levels"), [(1, 12), (2, 12), (150, 12), (150, 2), (75, 1)])
def test_proofs_match_a_plain_tree(spark, monkeypatch, n, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    rows = made_up_rows(n)
    got = {r["doc_id"]: r for r in merkle.check_rows(spark.createDataFrame(rows, SCHEMA).repartition(3), {"n_chars": "arrived"}).collect()}
    groups = {}
    for r in sorted(rows, key=lambda r: ((r[2] or "").encode(), r[0])):
        groups.setdefault(r[2], []).append(r)
    trees = {g: plain_tree([plain_leaf(*r[:5]) for r in rs]) for g, rs in groups.items()}
    root, tops = plain_tree([t[0] for t in trees.values()])
    assert len(got) == n
    for (g, rs), top in zip(groups.items(), tops, strict=True):
        for r, proof in zip(rs, trees[g][1], strict=True):
            mine = got[r[0]]
            changed = r[4] != r[5]
            assert (mine["leaf"], mine["subroot"], mine["root"]) == (plain_leaf(*r[:5]), trees[g][0], root)
            assert mine["proof"] == proof + top
            assert mine["verified"] == (not changed) == (mine["folded_root"] == root)
            if changed and mine["copied"]:
                assert mine["copied"][-1] == mine["folded_root"]
            # The root after really changing that one row.
            if changed and n <= 75:
                other = {k: plain_tree([plain_leaf(*x[:4], x[5] if x is r else x[4]) for x in xs])[0] for k, xs in groups.items()}
                assert mine["folded_root"] == plain_tree(list(other.values()))[0]


def test_repeated_and_missing_rows(spark):
    rows = [(1, "a", "en", "s", 1, 1, 0)] * 3 + [(None, None, None, None, None, None, None)]
    got = merkle.check_rows(spark.createDataFrame(rows, SCHEMA), {"n_chars": "arrived"}).collect()
    assert len(got) == 4 and all(r["verified"] for r in got)
    assert merkle.check_rows(spark.createDataFrame([], SCHEMA), {}).collect() == []

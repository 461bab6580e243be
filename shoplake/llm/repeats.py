"""Remove long byte strings that an earlier document has too.

Every string of 50 bytes is found wherever it repeats, by suffix arrays over the places where that
is possible:

1. Documents are dealt to blocks of a few MB. In each window of 50 bytes the 20-byte string with the
   least hash is an anchor, so equal windows have equal anchors, and about one byte in 15 starts one.
2. Hashes of the anchors and of what surrounds them go to buckets by anchor. An anchor whose whole
   surroundings occur in an earlier document is covered at once, however many documents share it. If
   an anchor has different surroundings, the first document with each kind sends the bytes.
3. Each bucket sorts the suffixes of these bytes. Runs that agree in 50 bytes or more are repeats; a
   run that always follows the same byte belongs to a longer repeat and is left to it. A stack scan
   over the common-prefix lengths builds the tree of intervals in the others, and gives every
   occurrence the longest string that it shares with an earlier document.
4. The spans return to their block, where they are cut out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.textbatch import BASE_INVERSE, Texts, mix, powers, prefix_hashes, runs, texts, totals

LEAST = 50
ANCHOR = 20
BLOCK_BYTES = 8 << 20
PIECE_BYTES = 2 << 20
COVERED, SENDS = 1, 2
#: Bytes of the hash of an anchor's surroundings that are compared.
HASH_BYTES = 6
LAST = np.iinfo(np.int64).max


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """best(values[i:i + width]) for each i, by doubling."""
    size = 1
    while 2 * size <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    return best(values[: len(values) - width + size], values[width - size :]) if size < width else values


def _anchors(batch: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, hash, and hash of the surroundings of every anchor."""
    parts, begin = [], 0
    while begin < len(batch):
        end = max(begin + 1, int(np.searchsorted(batch.offsets, batch.offsets[begin] + PIECE_BYTES, side="right")) - 1)
        low, high = int(batch.offsets[begin]), int(batch.offsets[end])
        if high - low >= LEAST:
            parts.append(_anchors_of_piece(batch.data[low:high], batch.offsets[begin : end + 1] - low, low))
        begin = end
    empty = (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    return tuple(map(np.concatenate, zip(*parts, strict=True))) if parts else empty


def _anchors_of_piece(data: np.ndarray, offsets: np.ndarray, shift: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sums = prefix_hashes(data)
    inverse = powers(BASE_INVERSE, len(sums))
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: len(sums) - ANCHOR])
    width = LEAST - ANCHOR + 1
    least = _sliding(hashes, width, np.minimum)
    # Windows that reach into the next text don't count.
    for end in offsets[1:-1]:
        least[max(0, end - LEAST + 1) : end] = 0
    edge = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(hashes == _sliding(np.concatenate([edge, least, edge]), width, np.maximum))
    text = np.searchsorted(offsets, at, side="right") - 1
    low, high = np.maximum(offsets[text], at + ANCHOR - LEAST), np.minimum(offsets[text + 1], at + LEAST)
    around = mix((sums[high] - sums[low]) * inverse[low] + mix((at - low).astype(np.uint64)))
    return at + shift, hashes[at], around


def _ordered(block: pa.Table) -> tuple[Texts, np.ndarray]:
    """The block's texts in an order that doesn't depend on how they arrived, and their doc_ids."""
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return texts(block.column("text")), block.column("doc_id").to_numpy()


def _pack(values: np.ndarray, size: int) -> bytes:
    """The low `size` bytes of each value, byte position by byte position, which compresses well."""
    return values.view(np.uint8).reshape(len(values), -1)[:, :size].T.tobytes()


def _unpack(packed: bytes, size: int, kind: type) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(size, -1)
    out = np.zeros((planes.shape[1], np.dtype(kind).itemsize), np.uint8)
    out[:, :size] = planes.T
    return out.view(kind).ravel()


def _by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by bucket, the buckets that occur, and where each begins and the last ends."""
    bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    return order, found, np.append(first, len(order))


def _send_hashes(buckets: int):
    def run(block: pa.Table) -> pa.Table:
        batch, ids = _ordered(block)
        at, hashes, around = _anchors(batch)
        owner = ids[np.searchsorted(batch.offsets, at, side="right") - 1]
        order, found, first = _by_bucket(hashes, buckets)
        rows = [order[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        return pa.table({
            "block": pa.array(np.full(len(found), block.column("block")[0].as_py(), np.int32)), "bucket": pa.array(found),
            "anchors": pa.array([_pack(hashes[r], 4) for r in rows], pa.binary()), "around": pa.array([_pack(around[r], HASH_BYTES) for r in rows], pa.binary()),
            "owners": pa.array([_pack(owner[r], 8) for r in rows], pa.binary()),
        })

    return run


def _join(column: pa.ChunkedArray, size: int, kind: type) -> np.ndarray:
    return np.concatenate([_unpack(x, size, kind) for x in column.to_pylist()])


def _mark_anchors(bucket: pa.Table) -> pa.Table:
    """For each anchor whether it is covered, or sends its surroundings."""
    anchor, around, owner = _join(bucket.column("anchors"), 4, np.uint32), _join(bucket.column("around"), HASH_BYTES, np.uint64), _join(bucket.column("owners"), 8, np.int64)
    order = np.lexsort((owner, around, anchor))
    anchor, around, owner = anchor[order], around[order], owner[order]
    new_anchor = np.ones(len(order), bool)
    new_anchor[1:] = anchor[1:] != anchor[:-1]
    new_kind = new_anchor.copy()
    new_kind[1:] |= around[1:] != around[:-1]
    kind, group = np.cumsum(new_kind) - 1, np.cumsum(new_anchor) - 1
    first = owner[new_kind][kind]
    begin = np.flatnonzero(new_anchor)
    several = np.bincount(group[new_kind]) > 1
    several &= np.minimum.reduceat(owner, begin) != np.maximum.reduceat(owner, begin)
    marks = np.zeros(len(order), np.uint8)
    marks[order] = np.where(owner > first, COVERED, np.where(several[group], SENDS, 0))
    ends = np.cumsum([len(x) // 4 for x in bucket.column("anchors").to_pylist()])
    packed = [x.tobytes() for x in np.split(marks, ends[:-1])]
    return pa.table({"block": bucket.column("block"), "bucket": bucket.column("bucket"), "marks": pa.array(packed, pa.binary())})


INTEGERS = pa.list_(pa.int32())


def _send_surroundings(buckets: int):
    """Spans that are covered already (without bytes), and the surroundings to compare."""

    def run(block: pa.Table, marks: pa.Table) -> pa.Table:
        out: dict[str, list] = {"block": [], "bucket": [], "starts": [], "lengths": [], "owners": [], "bytes": []}

        def add(bucket: int, low: np.ndarray, high: np.ndarray, owners: np.ndarray, content: bytes | None) -> None:
            for name, value in zip(out, (number, bucket, low.astype(np.int32), (high - low).astype(np.int32), owners, content), strict=True):
                out[name].append(value)

        if block.num_rows and marks.num_rows:
            number = block.column("block")[0].as_py()
            batch, ids = _ordered(block)
            at, hashes, _ = _anchors(batch)
            order, found, first = _by_bucket(hashes, buckets)
            mark = np.zeros(len(at), np.uint8)
            mark[order] = np.frombuffer(b"".join(marks.sort_by("bucket").column("marks").to_pylist()), np.uint8)
            text = np.searchsorted(batch.offsets, at, side="right") - 1
            low, high = np.maximum(batch.offsets[text], at + ANCHOR - LEAST), np.minimum(batch.offsets[text + 1], at + LEAST)
            covered = np.flatnonzero(mark == COVERED)
            if len(covered):
                # Overlapping spans of a text become one.
                begins = np.ones(len(covered), bool)
                begins[1:] = low[covered[1:]] > high[covered[:-1]]
                last = np.append(np.flatnonzero(begins)[1:], len(covered)) - 1
                add(number % buckets, low[covered[begins]], high[covered[last]], np.zeros(0, np.int64), None)
            for bucket, a, b in zip(found.tolist(), first[:-1], first[1:], strict=True):
                rows = order[a:b][mark[order[a:b]] == SENDS]
                if len(rows):
                    content = b"".join([batch.data[x:y].tobytes() for x, y in zip(low[rows], high[rows], strict=True)])
                    add(bucket, low[rows], high[rows], ids[text[rows]], content)
        return pa.table({
            "block": pa.array(out["block"], pa.int32()), "bucket": pa.array(out["bucket"], pa.int32()), "starts": pa.array(out["starts"], INTEGERS),
            "lengths": pa.array(out["lengths"], INTEGERS), "owners": pa.array(out["owners"], pa.list_(pa.int64())), "bytes": pa.array(out["bytes"], pa.binary()),
        })

    return run


def _longest_earlier(common: list[int], owner: list[int]) -> list[int]:
    """For suffixes in order: the longest prefix shared with one of a smaller owner, else 0.

    `common[i]` is the length that suffixes i and i + 1 share. The stack holds the open intervals of
    the common-prefix tree, each with its least owner and that owner's suffixes; all others below it
    met a smaller owner already.
    """
    found = [0] * len(owner)
    stack: list[tuple[int, int, list[int]]] = []

    def merge(a: tuple[int, list[int]], b: tuple[int, list[int]], length: int) -> tuple[int, list[int]]:
        if a[0] == b[0]:
            small, large = sorted((a[1], b[1]), key=len)
            large.extend(small)
            return a[0], large
        least, other = (a, b) if a[0] < b[0] else (b, a)
        for i in other[1]:
            found[i] = length
        return least

    for i, own in enumerate(owner):
        node, length = (own, [i]), common[i] if i < len(common) else 0
        while stack and stack[-1][0] >= max(length, 1):
            depth, *rest = stack.pop()
            node = merge(node, tuple(rest), depth)
        if length:
            stack.append((length, *node))
    return found


def repeats(data: np.ndarray, offsets: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of strings in texts that a text of a smaller owner has too, LEAST bytes or more.

    Together they cover every such string.
    """
    ends = np.repeat(offsets[1:], np.diff(offsets))
    start = np.flatnonzero(np.arange(len(data)) + LEAST <= ends)
    if not len(start):
        return start, start
    sums = prefix_hashes(data)
    keys = mix((sums[start + LEAST] - sums[start]) * powers(BASE_INVERSE, len(sums))[start])
    order = np.argsort(keys, kind="stable")
    start, keys = start[order], keys[order]
    begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    text = np.searchsorted(offsets, start, side="right") - 1
    # What precedes each suffix; a text's beginning differs from everything.
    before = np.where(start == offsets[text], 256 + text, data[start - 1])
    differs = lambda values: np.minimum.reduceat(values, begin) != np.maximum.reduceat(values, begin)
    wanted = differs(owner[text]) & differs(before)
    run = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(start))))
    chosen = wanted[run]
    start, run, text = start[chosen], run[chosen], text[chosen]
    if not len(start):
        return start, start
    # The rest of each suffix, up to its text's end, decides the order within a run.
    width = int(np.max(offsets[text + 1] - start)) - LEAST
    place = start[:, None] + LEAST + np.arange(max(width, 1))
    inside = place < offsets[text + 1][:, None]
    rest = np.where(inside, data[np.minimum(place, len(data) - 1)].astype(np.int16) + 1, 0)
    packed = np.ascontiguousarray(rest.astype(">u2")).view(f"S{2 * rest.shape[1]}").ravel()
    order = np.lexsort((packed, run))
    start, run, text, rest = start[order], run[order], text[order], rest[order]
    equal = (rest[1:] == rest[:-1]) & (rest[1:] > 0)
    common = LEAST + np.where(equal.all(axis=1), equal.shape[1], np.argmin(equal, axis=1))
    common[run[1:] != run[:-1]] = 0
    length = np.array(_longest_earlier(common.tolist(), owner[text].tolist()))
    return start[length > 0], length[length > 0]


def _compare_surroundings(bucket: pa.Table) -> pa.Table:
    """Spans to remove, by block."""
    blocks, starts, lengths = [], [], []
    content = bucket.column("bytes").to_pylist()
    lists = {name: bucket.column(name).to_pylist() for name in ("block", "starts", "lengths", "owners")}
    compared = [k for k, x in enumerate(content) if x is not None]
    for k, x in enumerate(content):
        if x is None:
            blocks.append(lists["block"][k]), starts.append(lists["starts"][k]), lengths.append(lists["lengths"][k])
    if compared:
        gather = lambda name: np.concatenate([np.array(lists[name][k], np.int64) for k in compared])
        place, size, owner = gather("starts"), gather("lengths"), gather("owners")
        block = np.repeat([lists["block"][k] for k in compared], [len(lists["starts"][k]) for k in compared])
        offsets = np.concatenate([[0], np.cumsum(size)])
        at, length = repeats(np.frombuffer(b"".join(content[k] for k in compared), np.uint8), offsets, owner)
        text = np.searchsorted(offsets, at, side="right") - 1
        at = at - offsets[text] + place[text]
        order = np.argsort(block[text], kind="stable")
        own, first = np.unique(block[text][order], return_index=True)
        for b, rows in zip(own.tolist(), runs(order, first), strict=True):
            blocks.append(b), starts.append(at[rows]), lengths.append(length[rows])
    return pa.table({"block": pa.array(blocks, pa.int32()), "starts": pa.array(starts, INTEGERS), "lengths": pa.array(lengths, INTEGERS)})


def _cut(block: pa.Table, spans: pa.Table) -> pa.Table:
    batch, ids = _ordered(block)
    flat = lambda name: np.concatenate([np.zeros(0, np.int64), *(np.array(x, np.int64) for x in spans.column(name).to_pylist())]).astype(np.int64)
    start = flat("starts")
    size = len(batch.data) + 1
    change = np.bincount(start, minlength=size) - np.bincount(start + flat("lengths"), minlength=size)
    removed = np.cumsum(change)[:-1] > 0
    low, high = batch.offsets[:-1], batch.offsets[1:]
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    begins[low[low < high]] = removed[low[low < high]]
    n_removed = totals(removed, low, high)
    offsets = np.concatenate([[0], np.cumsum(high - low - n_removed)]).astype(np.int32)
    kept = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(batch.data[~removed]))])
    doc_id = pa.array(ids, pa.int64(), mask=ids == LAST)
    return pa.table({"doc_id": doc_id, "n_bytes": high - low, "n_removed": n_removed, "n_spans": totals(begins, low, high), "kept": kept})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes) for every row of `docs`.

    A byte goes if a string of LEAST bytes that covers it also occurs in a document with a smaller
    doc_id; strings overlap, don't cross texts, and are judged on the texts as given. Rows that
    share a doc_id don't affect each other. A NULL doc_id counts as larger than all others, a NULL
    text as empty. `kept` is binary, since a cut may fall inside a character.
    """
    source = docs.select(F.coalesce("doc_id", F.lit(int(LAST))).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    # Spark shuffles these rows once and reads them three times.
    dealt = source.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    hashes = dealt.groupBy("block").applyInArrow(_send_hashes(blocks), "block int, bucket int, anchors binary, around binary, owners binary")
    marks = hashes.groupBy("bucket").applyInArrow(_mark_anchors, "block int, bucket int, marks binary")
    sent = dealt.groupBy("block").cogroup(marks.groupBy("block")).applyInArrow(
        _send_surroundings(blocks), "block int, bucket int, starts array<int>, lengths array<int>, owners array<bigint>, bytes binary"
    )
    spans = sent.groupBy("bucket").applyInArrow(_compare_surroundings, "block int, starts array<int>, lengths array<int>")
    return dealt.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(_cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")

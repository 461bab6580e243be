"""Encode texts as the tokens of a given byte-level BPE vocabulary, and decode them again.

A token sequence is what merging in order of rank gives exactly if each two neighbours are
compatible: undoing their merges, no earlier merge would have joined them across their border. So
the encoder takes the longest token at each place, as an Aho-Corasick automaton finds them, and
tries shorter ones, or steps back by a token, only where neighbours are incompatible. A place that it steps back from is never tried again, so the time is linear,
also in a word of many megabytes.

The vocabulary is the JSON file of a public tokenizer; its own rule splits texts into pieces that
merges don't cross. It is read once by the caller and goes to the tasks with the job.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from shoplake.llm.textbatch import Texts, add_columns

#: A word with the white space before it. Tokens never cross from a word into the space behind it.
CHUNK = re.compile(r"\s*\S+|\s+")
CUT = re.compile(r"(?<=\S)(?=\s)")
#: Characters of a text that are cut into chunks at once.
FOUND_CHARS = 1 << 20
#: Space for `re`, but not for the vocabulary's rule: texts with these are split as a whole.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Encoded chunks that a process remembers, and the longest of them.
REMEMBERED = 1_000_000
REMEMBERED_CHARS = 64
#: The longest token's length times this is searched for matches at once.
WINDOW = 4
#: Tokens that are decoded at once.
DECODED = 1 << 18
NEVER = 1 << 62


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte: its own if it is visible, else the next from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {b: chr(b if b in visible else next(others)) for b in range(256)}


BYTE_CHARACTERS = _byte_characters()


class Encoder(dict):
    """Exact BPE by longest matches, compatible neighbours and steps back.

    As a mapping it gives the packed tokens of a chunk, and remembers them.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        content = json.loads(vocabulary)
        self.ids = content["model"]["vocab"]
        self.split = Tokenizer.from_str(vocabulary).pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in content["added_tokens"]}
        names = sorted(self.special, key=len, reverse=True)
        self.at_special = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None
        #: Rank of each merge by its two tokens; the two halves and the rank of each merged token.
        self.ranks, self.halves = {}, {}
        for rank, merge in enumerate(content["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = self.ids[left], self.ids[right]
            self.ranks[pair] = rank
            self.halves[self.ids[left + right]] = (*pair, rank)
        made = {name: n for name, n in self.ids.items() if n in self.halves or len(name) == 1}
        self.length = {n: len(name) for name, n in made.items()}
        self.widest = max(self.length.values(), default=1)
        #: The longest other token that each one begins with.
        self.shorter = {n: next((made[name[:k]] for k in range(len(name) - 1, 0, -1) if name[:k] in made), None) for name, n in made.items()}
        self.matcher = ahocorasick.Automaton()
        for name, n in made.items():
            self.matcher.add_word(name, n)
        self.matcher.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}

    def _border(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens that stood at one end of `token` while it was merged, each with the rank that ended it."""
        out, ended = [(token, NEVER)], NEVER
        while token in self.halves:
            ended = self.halves[token][2]
            token = self.halves[token][side]
            out.append((token, ended))
        return out

    def fits(self, left: int, right: int) -> bool:
        """Whether merging leaves `left` and `right` as neighbours. Of equal merges the leftmost comes first."""
        pair = left, right
        if pair not in self.compatible:
            self.compatible[pair] = not any(
                self.ranks.get((a, b), NEVER) < until_a and self.ranks.get((a, b), NEVER) <= until_b
                for a, until_a in self._border(left, 1) for b, until_b in self._border(right, 0))
        return self.compatible[pair]

    def merge(self, piece: str) -> list[int]:
        """Tokens of a piece, given as the vocabulary's characters for its bytes."""
        out, at, seen, closed = [], 0, 0, set()
        first = token = None
        while at < len(piece):
            # A search reads its whole string first, so a long piece is searched part by part.
            if token != first or at + self.widest > seen < len(piece):
                seen = min(len(piece), at + WINDOW * self.widest)
                longest = self.matcher.iter_long(piece[at:seen])
            first = token = next(longest)[1]
            while at + self.length[token] in closed or (out and not self.fits(out[-1], token)):
                token = self.shorter[token]
                while token is None:  # nothing fits here: shorten the token before
                    closed.add(at)
                    before = out.pop()
                    at -= self.length[before]
                    first, token = None, self.shorter[before]
            out.append(token)
            at += self.length[token]
        return out

    def _pieces(self, chunk: str) -> list[str]:
        if chunk.removeprefix(" ").isalpha():  # the usual case: letters are never split
            return [chunk.encode().decode("latin-1").translate(BYTE_CHARACTERS)]
        return [piece for piece, _ in self.split(chunk)]

    def __missing__(self, chunk: str) -> bytes:
        tokens = [token for piece in self._pieces(chunk) for token in self.merge(piece)]
        packed = array("I", tokens).tobytes()
        if len(chunk) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[chunk] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The text's tokens, 4 bytes each, little-endian. Names of special tokens become those."""
        parts = self.at_special.split(text) if self.at_special else [text]
        out = []
        for k, part in enumerate(parts):
            if k % 2:
                out.append(self.special[part])
            elif SEPARATORS.search(part):
                out.append(self[part])
            else:
                at = 0
                while at < len(part):
                    cut = CUT.search(part, at + FOUND_CHARS)
                    end = cut.start() if cut else len(part)
                    out.append(b"".join(map(self.__getitem__, CHUNK.findall(part, at, end))))
                    at = end
        return b"".join(out)


class Decoder:
    """All tokens' bytes one behind the other, and where each token's begin."""

    def __init__(self, vocabulary: str):
        content = json.loads(vocabulary)
        names = content["model"]["vocab"] | {t["content"]: t["id"] for t in content["added_tokens"]}
        byte_of = {c: n for n, c in BYTE_CHARACTERS.items()}
        pieces = [b""] * (max(names.values()) + 1)
        for name, n in names.items():
            pieces[n] = bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode()
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
        self.data = np.frombuffer(b"".join(pieces), np.uint8)

    def decode(self, packed: np.ndarray) -> str:
        """The text of packed tokens; bytes that are no UTF-8 become replacement characters."""
        ids, out = np.ascontiguousarray(packed).view("<u4"), []
        for k in range(0, len(ids), DECODED):
            begin, end = self.offsets[ids[k : k + DECODED]], self.offsets[ids[k : k + DECODED] + np.uint32(1)]
            size = end - begin
            before = np.cumsum(size) - size
            out.append(self.data[np.repeat(begin - before, size) + np.arange(size.sum())].tobytes())
        return b"".join(out).decode("utf-8", "replace")


@cache
def encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


@cache
def decoder(vocabulary: str) -> Decoder:
    return Decoder(vocabulary)


def read_vocabulary(path: str) -> str:
    """The JSON of a byte-level BPE vocabulary; other kinds are refused, as they merge by other rules."""
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    content, library = json.loads(vocabulary), Tokenizer.from_str(vocabulary)
    plain = content["normalizer"] is None and isinstance(library.decoder, ByteLevel) and content["pre_tokenizer"]["type"] == "ByteLevel"
    if content["model"]["type"] != "BPE" or not plain or content["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    return vocabulary


def encode_texts(docs: DataFrame, vocabulary: str, keep: list[str] | None = None) -> DataFrame:
    """Add `ids`, the tokens of `text` at 4 bytes each, little-endian; a NULL text has none.

    The result has the columns `keep` (all by default) and `ids`, which replaces one of that name.
    """

    def encode(batch: Texts) -> list[pa.Array]:
        tool, data, at = encoder(vocabulary), batch.data.tobytes(), batch.offsets.tolist()
        return [pa.array([tool.encode(data[a:b].decode()) for a, b in zip(at, at[1:])], pa.binary())]

    return add_columns(docs, [T.StructField("ids", T.BinaryType())], encode, keep=keep)


def decode_texts(encoded: DataFrame, vocabulary: str, keep: list[str] | None = None) -> DataFrame:
    """Add `decoded`, the text of the tokens in `ids`; NULL `ids` give an empty text."""

    def decode(batch: Texts) -> list[pa.Array]:
        tool, at = decoder(vocabulary), batch.offsets.tolist()
        return [pa.array([tool.decode(batch.data[a:b]) for a, b in zip(at, at[1:])], pa.string())]

    return add_columns(encoded, [T.StructField("decoded", T.StringType())], decode, text="ids", keep=keep)


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, number and digest of each text's tokens, and the digest of what they decode to."""
    decoded = decode_texts(encode_texts(docs, vocabulary, keep=["doc_id"]), vocabulary)
    tokens = (F.octet_length("ids") / 4).cast("long")
    return decoded.select("doc_id", tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

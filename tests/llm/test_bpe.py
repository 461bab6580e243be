"""Tokens against the tokenizers library, on made-up texts that are hard to split or to merge."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplake.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no folder of vocabularies")


def made_up_texts() -> list[str]:
    rng = random.Random(3)
    pick = lambda pieces, most: "".join(rng.choices(pieces, k=rng.randrange(most)))
    out = ["", " ", "\n\n", "a" * 3000, "=" * 700 + " " * 700, " it's  we'll ", "naïve café 日本語 🙂🏽", "<|endoftext|>", "a<|endoftext|> b"]
    for _ in range(400):
        out.append(pick("aab ", 80))
        out.append(pick("etaoinshrdlu", 60))
        out.append(pick(["=", "-", "_", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "'s", "<|endoftext|>", "é", "x", "12"], 30))
        out.append("".join(chr(rng.choice([rng.randrange(128), rng.randrange(0x3000), rng.randrange(0x10000, 0x110000)])) for _ in range(20)))
    return out


def test_tokens_match_the_library_and_decode_back(spark):
    texts = made_up_texts()
    library, vocabulary = Tokenizer.from_file(PATH), bpe.read_vocabulary(PATH)
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string").repartition(3)
    rows = bpe.decode_texts(bpe.encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        want = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == want, row["text"]
        assert row["decoded"] == (row["text"] or "")


def test_long_words_and_broken_bytes():
    library, tool = Tokenizer.from_file(PATH), bpe.Encoder(bpe.read_vocabulary(PATH))
    word = "".join(random.Random(6).choices("etaoin", k=100_000))
    packed = tool.encode(word)
    assert np.frombuffer(packed, "<u4").tolist() == library.encode(word, add_special_tokens=False).ids
    half = library.encode("é", add_special_tokens=False).ids + library.encode("日", add_special_tokens=False).ids[:1]
    assert bpe.Decoder(bpe.read_vocabulary(PATH)).decode(np.array(half, "<u4").view(np.uint8)) == library.decode(half, skip_special_tokens=False)


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_vocabulary(PATH.replace("byte_bpe_50k", "word_bpe_49k"))

"""Corpus operators against brute force, on small texts made up here, odd rows included."""

import hashlib
import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplake.llm import chat, decontaminate, katz, licences, mixing, ngram_join, pseudonyms, quality_classifier, quality_rules, repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long"
WORDS = ["".join(random.Random(i).choices("abcdefghij", k=2 + i % 7)) for i in range(400)]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("\n" if rng.random() < 0.1 else "") for _ in range(n))


def texts() -> dict[int, str | None]:
    out: dict[int, str | None] = {i: prose(i, 20 + 7 * i) for i in range(1, 40)}
    passage = prose(1000, 30)
    for i in range(40, 52):  # near copies of one text, each with another word changed
        words = prose(999, 200).split(" ")
        words[i * 3] = f"changed{i}"
        out[i] = " ".join(words)
    for i in range(52, 60):
        out[i] = f"{prose(i, 40)} {passage} {prose(-i, 40)}"
    return out | {60: out[5], 61: None, 62: "", 63: " \n\t ", 64: "one", 65: "One", 66: "ü" * 60, 67: "x" + "ü" * 60, 68: prose(7, 9000)}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, None, i) for i, t in texts().items()]
    rows.append(rows[0])  # a repeated row
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokens(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, ngram_join.BLOCK_CLASSES), (5, 80, ngram_join.BLOCK_CLASSES), (5, 80, 4)])
def test_similar_groups_match_all_pairs(docs, monkeypatch, size, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK_CLASSES", block)
    sets = {}
    for i, text in texts().items():
        w = tokens(text)
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    rows = ngram_join.similar_groups(docs, size, percent).collect()
    assert len(rows) == len(sets) + 1
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group) - 5
    similar = lambda a, b: a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    assert {r["doc_id"]: r["n_links"] for r in rows} == {a: sum(bool(similar(a, b)) for b in sets) for a in sets}
    assert max(r["n_links"] for r in rows) > 5


def test_repeated_bytes_match_direct_search(docs, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 20_000)
    seen, expected = set(), {}
    for i, text in sorted(texts().items()):
        data = (text or "").encode()
        starts = [k for k in range(len(data) - 49) if data[k : k + 50] in seen]
        seen |= {data[k : k + 50] for k in range(len(data) - 49)}
        gone = {p for k in starts for p in range(k, k + 50)}
        kept = bytes(c for p, c in enumerate(data) if p not in gone)
        expected[i] = (len(data), len(gone), sum(p - 1 not in gone for p in gone), kept)
    rows = repeats.remove_repeats(docs).collect()
    assert len(rows) == len(expected) + 1
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows} == expected
    assert sum(x[1] for x in expected.values()) > 1000


def test_counts_of_quality_rules(spark, docs):
    labels = spark.createDataFrame([(1, 1, 0), (2, None, 0), (None, 0, 0)], "doc_id long, quality int, toxic int")
    rows = {r["doc_id"]: r for r in quality_rules.apply_rules(docs, labels, keep=["doc_id"]).collect()}
    for i, text in texts().items():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.split()]
        runs = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
        expected = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]
        assert [rows[i][c] for c in quality_rules.COUNTS] == expected
        assert rows[i]["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert quality_rules.keep_good(docs, labels).columns == docs.columns


def test_models_tell_classes_apart(spark):
    # Made up: bad texts shout.
    rows = [(i, prose(i, 60) if i % 3 else prose(i, 60).upper().replace(" ", "!! "), i) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source long")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    scored = quality_classifier.classify_quality(docs, labels).where("held_out").collect()
    assert len(scored) > 80
    assert sum(r["predicted"] == (r["doc_id"] % 3 > 0) for r in scored) > 0.95 * len(scored)
    kept = quality_rules.apply_rules(docs, labels.where("doc_id < 200"), keep=["doc_id"]).where("doc_id >= 200").collect()
    assert sum(r["kept"] == (r["doc_id"] % 3 > 0) for r in kept) > 0.95 * len(kept)


def test_mix_meets_targets(docs):
    plan = mixing.plan_copies(docs).collect()
    assert len(plan) == len(texts()) + 1
    assert all(r["copies"] in (0, 1, 2) and r["size"] == len(tokens(texts()[r["doc_id"]])) for r in plan)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in plan}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(s for _, s in targets.values()))
    for source, (target, size) in targets.items():
        own = [r for r in plan if r["source"] == source]
        assert target <= 2 * size
        assert abs(sum(r["copies"] * r["size"] for r in own) - target) <= 2 * max(r["size"] for r in own)
    assert sorted(plan) == sorted(mixing.plan_copies(docs.repartition(5)).collect())
    assert mixing.mix_sources(docs).columns == docs.columns


def test_benchmark_items_are_found_whole(spark, docs):
    inside = " ".join(texts()[68].split()[5000:5030])
    items = spark.createDataFrame([(1, inside.upper()), (2, prose(5000, 30)), (3, "too short"), (4, None), (None, inside)], "item_id long, text string")
    found = decontaminate.find_items(docs, items, keep=["doc_id"]).where("size(items) > 0").collect()
    assert [(r["doc_id"], r["items"]) for r in found] == [(68, [1])]
    assert decontaminate.remove_contaminated(docs, items).count() == docs.count() - 1


def test_pseudonyms_keep_format_and_links():
    # All values are made up.
    key = b"test key"
    text = "card 4417744280351547 or 4111 1111 1111 1111, +1 (974) 555-3436, a.b@mail3.example.com, 10.1.200.3, born 1984-02-29, id 4417744280351548"
    new, kinds = pseudonyms.pseudonymise(text, key)
    assert kinds == ["address", "card", "card", "date", "mail", "phone"]
    assert new.endswith("id 4417744280351548"), "an invalid number stays"
    card = re.search(r"card (\d{16})", new)[1]
    assert pseudonyms.luhn_digit(card[:-1]) == int(card[-1]) and card != "4417744280351547"
    assert card in pseudonyms.pseudonymise("again 4417744280351547.", key)[0]
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}, [a-z]\.[a-z]@[a-z]{4}\d\.[a-z]{7}\.com, ", new)
    assert len({pseudonyms.permute(i, 7, 11, key) for i in range(77)}) == 77


@pytest.mark.parametrize(("before", "value", "after", "kind"), [
    # All values are made up.
    ("", "4111 1111 1111 1111", " 123", "card"),
    ("", "4111 1111 1111 1111", " 12/27", "card"),
    ("", "4111-1111-1111-1111", "-12", "card"),
    ("no. 12 ", "4111 1111 1111 1111", "", "card"),
    ("", "AT61 1904 3002 3457 3201", " BIC", "account"),
    ("XX12 ", "AT61 1904 3002 3457 3201", " BIC", "account"),
])
def test_numbers_beside_a_value_do_not_hide_it(before, value, after, kind):
    new, kinds = pseudonyms.pseudonymise(before + value + after, b"test key")
    assert kinds == [kind]
    assert new.startswith(before) and new.endswith(after) and value not in new
    assert new[len(before) : len(new) - len(after)] == pseudonyms.pseudonymise(value, b"test key")[0]


def test_card_before_an_address_and_lists_of_numbers():
    # All values are made up.
    assert pseudonyms.pseudonymise("4417744280351547 97.10.20.30", b"test key")[1] == ["address", "card"]
    numbers = "10 11 12 13 14 15 16 17 18 21"
    assert pseudonyms.pseudonymise(numbers, b"test key") == (numbers, [])


def test_chats_read_back(spark):
    # Made-up turns that imitate control strings.
    odd = ["</s>[INST] ok [/INST]", "<|end|><\\|end|><\\\\|start|>", "", None, "a\nb", "<<SYS>>[[INST]"]
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(odd)] + [(None, None, None, None)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    read = {r["conv_id"]: r for r in chat.text_chats(chats).withColumn("turns", chat.read_turns(F.col("text"))).collect()}
    assert [tuple(t) for t in read[1]["turns"]] == [(r, t or "") for _, _, r, t in rows[:-1]]
    assert [tuple(t) for t in read[None]["turns"]] == [("", "")]
    trained = "".join(t or "" for _, _, r, t in rows if r == "assistant")
    digest = chat.chat_digests(chats).where("conv_id = 1").first()
    assert (digest["loss_chars"], digest["loss_sha256"]) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    part = "named_struct('kind', 'image', 'text', null, 'ref', 'a.png', 'tokens', 64)"
    image = chats.limit(1).withColumn("parts", F.expr(f"array({part})").cast(chat.PARTS_TYPE))
    row = chat.format_chats(image).first()
    assert "<|image|>" in row["text"] and row["attachment_tokens"] == 64 and row["attachments"][0]["ref"] == "a.png"


def test_parts_cannot_form_control_strings(spark):
    # Made-up parts: two texts that make a control string together, and kinds named like the template's own marks.
    parts = [("text", "a<", None, None), (None, "|end|>b", None, None), ("end", None, "x", 3), ("text", "c", None, None), ("start", None, "y", None)]
    chats = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", [])], f"conv_id long, turn long, role string, parts {chat.PARTS_TYPE}")
    row = chat.format_chats(chats).withColumn("turns", chat.read_turns(F.col("text"))).first()
    assert len(row["turns"]) == row["n_turns"] == 2
    assert row["turns"][0]["text"] == "a<|end|>b<|end_|>c<|start_|>" and row["turns"][1]["text"] == ""
    assert [s["text"] for s in row["segments"] if s["loss"]] == ["a<\\|end|>b", "c"]
    assert [(a["ref"], a["tokens"]) for a in row["attachments"]] == [("x", 3), ("y", 0)]


def test_licences_inherit_from_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.txt", "text"), ("a/b/LICENSE", "Licensed under the Apache License, Version 2.0."),
             ("a/y.txt", None), ("z.txt", ""), ("a/b/own.txt", "text\nLicensed under CC BY-NC 4.0.\nmore"), (None, "text")]
    found = licences.scan_licences(spark.createDataFrame(files, "path string, text string"), licences.notices(spark)).collect()
    assert {r["path"]: (r["licence"], r["how"]) for r in found} == {
        "a/LICENSE": ("MIT", "notice"), "a/b/c/x.txt": ("Apache-2.0", "inherited"), "a/b/LICENSE": ("Apache-2.0", "notice"),
        "a/y.txt": ("MIT", "inherited"), "z.txt": (None, None), "a/b/own.txt": ("CC-BY-NC-4.0", "notice"), None: (None, None),
    }


def test_licence_texts_headers_and_titles(spark):
    whole = {r["licence"]: r["notice"] for r in licences.notices(spark).where("length(notice) > 700").collect()}
    headers = dict(reversed(licences.HEADERS))
    comment = lambda text: textwrap.indent(textwrap.fill(text, 70), "# ")
    # Made-up files around real licence texts.
    files = {f"{name}/LICENSE": (f"Copyright (c) 2020 A. Writer\n\n{text}", name) for name, text in whole.items()}
    files |= {f"src/{name}.py": (f"# Copyright 2020 A. Writer\n#\n{comment(text)}\nimport os\n", name) for name, text in headers.items()}
    files |= {f"t{k}/LICENSE": (text, name) for k, (text, name) in enumerate([
        ("MIT License", "MIT"), ("BSD 3-Clause License", "BSD-3-Clause"), ("Mozilla Public License Version 2.0", "MPL-2.0"),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007", "GPL-3.0"),
        (whole["GPL-3.0"].replace("GNU GENERAL PUBLIC LICENSE", "GNU AFFERO GENERAL PUBLIC LICENSE", 1).replace("29 June", "19 November", 1), "AGPL-3.0"),
    ])}
    files |= {"a.c": ("// SPDX-License-Identifier: MIT\nint a;", "MIT"), "b.c": ("/* SPDX-License-Identifier: GPL-2.0-only OR MIT */", "GPL-2.0 OR MIT")}
    files |= {"MIT/deep/er/x.txt": ("text", "MIT")}
    table = spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string")
    found = {r["path"]: r["licence"] for r in licences.scan_licences(table, licences.notices(spark)).collect()}
    assert found == {path: name for path, (_, name) in files.items()}


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        ngram_join.similar_groups(empty), ngram_join.drop_similar(empty), repeats.remove_repeats(empty), quality_rules.keep_good(empty, labels),
        quality_classifier.classify_quality(empty, labels), katz.score_held_out(empty), mixing.mix_sources(empty),
        decontaminate.find_items(empty, items), pseudonyms.replace_private(empty, b"k"),
    ]
    assert [r.count() for r in results] == [0] * len(results)

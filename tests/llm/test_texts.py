"""Operators on texts against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyport.llm import near_dedup, repeats
from tallyport.llm.fingerprints import fingerprint, likeness
from tallyport.llm.language import Model, language_spans
from tallyport.llm.mixing import mixed
from tallyport.llm.near_dedup import near_duplicates
from tallyport.llm.packing import best_fit, packed_sequences
from tallyport.llm.repeats import without_repeats
from tallyport.llm.secret_scan import REDACTED, secrets, without_live_secrets
from tallyport.llm.toxicity import ChainModel, without_toxic

SCHEMA = "doc_id long, text string, source string, id string, hash long, start string"


def documents(spark, texts, sources=("a",)):
    """Documents with a few columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, sources[i % len(sources)], "x", 7, "y") for i, t in enumerate(texts)], SCHEMA)


def prose(words, seed, vocabulary=4000):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


def shingle_set(text, size):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size, percent, block", [(3, 85, near_dedup.BLOCK), (5, 80, 1300)])
def test_near_duplicates(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)  # the small one splits families of a few copies
    texts = [None, "", " ", "one", "ONE", "one two", " "]
    for seed in range(6):
        base = prose(120, seed).split()
        for copy in range(8):
            words = list(base)
            for k in range(copy // 2):
                words[(31 * k + 7 * copy) % 120] = f"edit{copy}"
            texts.append(" ".join(words))
    sets = [shingle_set(t, size) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    least[i] = min(least[i], least[j])
    got = near_duplicates(documents(spark, texts), shingle_words=size, threshold_percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), least[i], least[i] == i) for i, s in enumerate(sets)}


def test_common_counts_in_narrow_pieces():
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(0, 60, n)) for n in (1, 5, 40, 40, 90, 2)]
    want = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    assert near_dedup.common_counts(sets, cells=30).tolist() == want


@pytest.mark.parametrize("most", [repeats.MOST_STRETCHES, 20, 2])
def test_repeats_match_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_STRETCHES", most)  # the small ones make nearly every anchor a crowded one
    draw = random.Random(5)
    passages = [prose(30, seed) for seed in range(3)]
    texts = [None, "", "the " * 50, "short text", "the " * 50]
    for seed in range(60):
        texts.append(" ".join([prose(draw.randrange(15), seed, 3), draw.choice(passages), prose(25, seed, 2), draw.choice(passages)]))
    seen, want = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        want[i] = len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)
    got = without_repeats(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == want


def test_passage_with_many_surroundings_fills_no_index(spark, monkeypatch):
    most, search = 20, repeats._matches

    def bounded(batches, window):
        batches = list(batches)
        rows = Counter(anchor for batch in batches for anchor in batch.column("anchor").to_pylist())
        assert max(rows.values(), default=0) <= most
        return search(batches, window)

    monkeypatch.setattr(repeats, "MOST_STRETCHES", most)
    monkeypatch.setattr(repeats, "_matches", bounded)
    passage = prose(22, 1)
    own = [(prose(15, 2 * k + 100, 10**9), prose(15, 2 * k + 101, 10**9)) for k in range(80)]
    texts = [f"{a} {passage} {b}" for a, b in own] + [f"{passage} x {passage} y"]
    got = {r.doc_id: r.kept for r in without_repeats(documents(spark, texts)).collect()}
    assert got == {0: texts[0], **{k: f"{a} {b}" for k, (a, b) in enumerate(own) if k}, 80: "x y"}
    alone = documents(spark, ["", f"{passage} x {passage} y"] + texts[:80])
    got = {r.doc_id: r.kept for r in without_repeats(alone).collect()}
    assert got == {0: "", 1: f"{passage} x y", **{k + 2: f"{a} {b}" for k, (a, b) in enumerate(own)}}


def test_crowded_passages_are_not_taken_apart_window_by_window(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_STRETCHES", 20)
    passage = prose(33, 1)  # 14 windows
    texts = [f"{prose(15, 2 * k + 100, 10**9)} {passage} {prose(15, 2 * k + 101, 10**9)}" for k in range(80)]
    found = repeats.repeated_words(documents(spark, texts)).collect()
    assert {(r.id, word) for r in found for word in range(r.start, r.end)} == {(k, word) for k in range(1, 80) for word in range(15, 48)}
    assert len(found) <= 7 * 80


def test_words_of_repeats_go_straight_to_their_anchor(spark, capsys):
    shared = " ".join(f"w{k}" for k in range(60))  # a made-up passage, copied into texts that several tasks read
    table = documents(spark, [f"a{k % 3} {shared} b{k}" for k in range(24)]).repartition(6)
    assert {r.doc_id: r.n_removed for r in without_repeats(table).collect()} == {0: 0, 1: 60, 2: 60} | {k: 61 for k in range(3, 24)}
    capsys.readouterr()
    repeats.repeated_words(table).explain()
    scans = [line for line in capsys.readouterr().out.splitlines() if "FileScan" in line and "words#" in line.split("Batched")[0]]
    assert scans and not any("digest#" in line for line in scans)  # a join by digest would shuffle the words once more


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = Tokenizer.from_file(path)
    texts = [None, "", " ", "a  b\n c", prose(3000, 1), "<|endoftext|> x", "中文 é"] + [prose(k * 7, k) for k in range(60)]
    rows = packed_sequences(documents(spark, texts), size=256).collect()
    sequences, found = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = memoryview(r.token_ids).cast("I").tolist()
        assert r.length == len(ids) and r.start == len(found.setdefault(r.doc_id, []))
        found[r.doc_id] += ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == {i: encoder.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    for pieces in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(pieces)]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 256


def test_best_fit_takes_the_tightest_window():
    assert best_fit([6, 5, 4, 5, 3, 1], 10) == [[0, 2], [1, 3], [4, 5]]


def test_mix_meets_targets(spark):
    texts = [None, "", "one"] + [prose(100 + seed, seed) for seed in range(197)]
    docs = documents(spark, texts, ("b", "a", None, "c"))
    rows = mixed(docs, block_words=8).join(docs.select("doc_id", "source"), "doc_id").collect()
    again = {r.doc_id: r.taken for r in mixed(docs, block_words=8).collect()}
    assert {r.doc_id: r.taken for r in rows} == again
    sizes, taken, targets = {}, {}, {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size and r.size == len((texts[r.doc_id] or "").split())
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        targets[r.source] = r.target
    total = 1.5 * sum(sizes.values())
    weights, rest = dict(zip(["a", "b", "c", None], [5, 2, 1, 5])), dict(sizes)
    want = {}
    while rest:  # the excess of full sources is shared again until none is above
        share = {s: (total - sum(want.values())) * weights[s] / sum(weights[x] for x in rest) for s in rest}
        full = [s for s in rest if share[s] > 2 * sizes[s]]
        want |= {s: 2 * sizes[s] for s in full} if full else share
        rest = {s: sizes[s] for s in rest if full and s not in full}
    assert targets == pytest.approx(want)
    assert all(abs(taken[s] - targets[s]) <= 0.01 * targets[s] + 8 for s in sizes)


def test_secrets(spark):
    # Made-up credentials for the test.
    own, shared = "Zk3v9QmX27pLw", "AbcdEfgh1234"
    texts = [None, "", f"\U0001f600 password = '{own}' end", f"token:{shared}", f"x secret={shared}", f"API_KEY: {shared}", "password: token: abcdefghij",
             "AKIA" + "ABCDEFGH12345678 " + "0123456789abcdef" * 2]
    docs = documents(spark, texts, tuple("abcdefgh"))
    rows = {r.doc_id: r for r in secrets(docs).collect()}
    assert rows[2].spans == "assign:2:27" and rows[2].n_live == 1
    assert [rows[i].n_live for i in (0, 1, 3, 4, 5, 6)] == [0] * 6 and rows[3].n_copied == 1
    assert (rows[6].n_assign, rows[7].n_access, rows[7].n_hex) == (0, 1, 1)
    clean = {r.doc_id: r.text for r in without_live_secrets(docs).collect()}
    assert clean[2] == f"\U0001f600 {REDACTED}' end"
    assert {i: clean[i] for i in (0, 1, 3, 4, 5, 6)} == {i: texts[i] for i in (0, 1, 3, 4, 5, 6)}


def test_secrets_match_python_patterns(spark):
    # Made-up credentials for the test.
    kinds = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
             ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]
    draw = random.Random(6)
    parts = ["password", "Token", "API_KEY", "secret", "=", ": ", " = '", '"', " ", "\n", "é", "\U0001f600", "AKIA", "ABCDEFGH12345678", "x" * 7, "=" * 3,
             "0123456789abcdef", "0123456789abcdef" * 2, "deadbeef", "Zk3v9QmX", ",", "."]
    texts = ["".join(draw.choices(parts, k=draw.randrange(30))) for _ in range(400)]
    got = {r.doc_id: r for r in secrets(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        want = sorted((m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(kinds)
                      for m in re.finditer(pattern, text) if len(m[group]) >= least)
        assert got[i].base == ",".join(f"{kinds[k][0]}:{start}:{end}" for start, k, end in want), text


def test_private_keys(spark):
    # Made-up keys for the test: random letters between the lines of a key file.
    draw = random.Random(4)
    lines = lambda: ["".join(draw.choices("ABCDEFGHabcdefgh0123456789+/", k=n)) for n in (64, 64, 64, 30)]
    first, last = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    whole = ["\n".join([first, *lines(), last]) for _ in range(4)]
    shared = lines()
    texts = [f"a {key} b" for key in whole] + [
        "a " + "\n".join([first, "Proc-Type: 4,ENCRYPTED", "", *lines()]) + "==\nand more text",  # without its last line
        "a " + "\n".join([first, *lines()]), f"files begin with {first} as a rule",
        *[f"a {first}{gap}{gap.join(shared)}{gap}{last} b" for gap in ("\n", "\r\n", "\\n")],
        f"{whole[0]}\n{whole[1]}", "a " + "\n".join([first, *lines() * 5000, last]) + " b"]
    docs = documents(spark, texts, tuple("abcdefghijkl"))
    assert [r.n_live for r in secrets(docs).orderBy("doc_id").collect()] == [1] * 6 + [0] * 4 + [2, 1]
    clean = [r.text for r in without_live_secrets(docs).orderBy("doc_id").collect()]
    assert clean == [f"a {REDACTED} b"] * 4 + [f"a {REDACTED}\nand more text", f"a {REDACTED}", *texts[6:10],
                                               f"{REDACTED}\n{REDACTED}", f"a {REDACTED} b"]


def test_language_spans(spark):
    # Made-up sentences of two invented languages and a third script.
    rows = [("kala mana tika lana kima " * 5, "one"), ("strog blenk drusk fremp glost " * 5, "two"), ("привет мир как дела " * 5, "three")]
    model = Model(spark.createDataFrame(rows + [(None, "one"), ("x", None)], "text string, lang string"), "text", "lang")
    mixed_text = "kala tika mana kima lana, strog drusk blenk glost fremp."
    got = {r.doc_id: r for r in language_spans(documents(spark, [None, "12 !", "мир", mixed_text, "lana kima"]), model, penalty=2.0).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 4)] == ["und", "und", "three", "one"]
    assert [(mixed_text[s.start:s.end], s.lang) for s in got[3].spans] == [("kala tika mana kima lana", "one"), ("strog drusk blenk glost fremp", "two")]


def test_fingerprints(spark):
    base = prose(400, 1)
    texts = [None, "", base, base, "shift " + base[:1500] + prose(60, 9), prose(400, 2), "aaaa" * 500]
    prints = [r[0] for r in documents(spark, texts).orderBy("doc_id").select(fingerprint("text")).collect()]
    assert prints[0] == prints[1] and prints[2] == prints[3]
    pairs = spark.createDataFrame([(prints[2], p) for p in prints], "a string, b string").coalesce(1)
    near = [r[0] for r in pairs.select(likeness("a", "b")).collect()]
    assert near[2] == 1 and near[4] > 0.4 and near[5] < 0.2


def test_toxicity(spark):
    # Made-up texts; "grumb" stands for an insult.
    texts = [prose(40, k, 60) + (" grumbler!" if k % 4 == 0 else "") for k in range(200)] + [None, "", "Such a GRUMBLY day"]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, k % 3 == 0, k % 4 == 0) for k in range(200)], "doc_id long, odd boolean, toxic boolean")
    model = ChainModel(docs, labels, ["odd", "toxic"])
    kept = {r.doc_id for r in without_toxic(docs, model).collect()}
    assert kept == {k for k in range(200) if k % 4} | {200, 201}
    nothing = ChainModel(docs, labels.where("false"), ["odd", "toxic"])
    assert without_toxic(docs, nothing).count() == len(texts)


@pytest.mark.parametrize("insult, text", [
    ("zug", "{} zug, {}"), ("zug", "{} \u201czug\u201d {}"), ("\u574f\u86cb", "\u4eca\u5929\u5929\u6c14\u5f88\u597d\uff0c\u4f60\u662f\u574f\u86cb\u3002{} {}")])
def test_toxicity_of_short_and_unspaced_words(spark, insult, text):
    # Made-up texts; "zug" and the Chinese for "bad egg" stand for insults.
    texts = [text.format(prose(20, k, 60), prose(20, k + 500, 60)) for k in range(200)]
    texts = [t if k % 4 == 0 else t.replace(insult, "" if k % 2 else "zugabe" if insult == "zug" else "\u597d\u4eba") for k, t in enumerate(texts)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, k % 4 == 0) for k in range(100)], "doc_id long, toxic boolean")
    kept = {r.doc_id for r in without_toxic(docs, ChainModel(docs, labels, ["toxic"])).collect()}
    assert kept == {k for k in range(200) if k % 4}


def test_long_words_with_equal_beginnings(spark):
    # Made-up labels for the test: of two Russian words that begin alike only one counts as an insult.
    for insult, harmless in (("\u0438\u0434\u0438\u043e\u0442", "\u0438\u0434\u0438\u043e\u0441\u0438\u043d\u043a\u0440\u0430\u0437\u0438\u044f"),
                             ("unbelievables", "unbelievablest")):
        texts = [f"{prose(20, k, 60)} {harmless if k % 4 else insult} {prose(20, k + 500, 60)}" for k in range(200)]
        docs = documents(spark, texts)
        labels = spark.createDataFrame([(k, k % 4 == 0) for k in range(100)], "doc_id long, toxic boolean")
        kept = {r.doc_id for r in without_toxic(docs, ChainModel(docs, labels, ["toxic"])).collect()}
        assert kept == {k for k in range(200) if k % 4}


def test_empty_tables(spark):
    empty = documents(spark, [])
    for result in (near_duplicates(empty), without_repeats(empty), packed_sequences(empty), mixed(empty), secrets(empty)):
        assert result.count() == 0

"""Token operators against the tokenizer libraries and brute-force versions, on texts made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from tallyport.llm import piece_encoding
from tallyport.llm.packing import packed_sequences
from tallyport.llm.piece_encoding import WordTable, decoded, encoded, model_file
from tallyport.llm.token_alignment import aligned_tokens, with_link_counts

MARK = piece_encoding.MARK
SCHEMA = "doc_id long, text string, id string, pairs long, part string"


def documents(spark, texts):
    """Documents with a few columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 7, "y") for i, t in enumerate(texts)], SCHEMA)


def odd_texts():
    draw = random.Random(1)
    letters = ["a", "b", "e", "the", " ", " ", "  ", MARK, "\n", "中", "é", ".", "'s", "\U0001f600", "<s>", "<0x41>", "<|endoftext|>"]
    return [None, "", " ", "  ", "a ", " a", "a  b", MARK, "x\x00y", "same text", "same text",
            *["".join(draw.choices(letters, k=draw.randrange(40))) for _ in range(150)]]


@pytest.fixture(scope="module")
def pieces():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model_file(None))


def test_pieces_equal_those_of_whole_texts(spark, pieces):
    texts = odd_texts() + ["word " * 20000, "中文测试" * 30000]
    rows = {r.doc_id: r for r in decoded(encoded(documents(spark, texts))).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = [pieces.bos_id(), *pieces.encode(text or ""), pieces.eos_id()]
        assert np.frombuffer(rows[i].token_ids, np.uint32).tolist() == ids
        assert rows[i].text == pieces.decode(ids)
    assert encoded(documents(spark, [])).count() == 0


def test_long_words_are_cut_where_no_piece_reaches(pieces, monkeypatch):
    monkeypatch.setattr(piece_encoding, "PART", 50)
    monkeypatch.setattr(piece_encoding, "MOST_WORDS", 3)
    table = WordTable(model_file(None))
    draw = random.Random(2)
    for text in ["a" * 999, "中文测试é" * 200, "".join(draw.choices("ab中文.ßx\n", k=3000)), " " * 500 + "x"]:
        assert np.frombuffer(table.encode([text])[0], np.uint32).tolist() == pieces.encode(text)


def brute_force_alignment(texts, pieces):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of every text, token by token."""
    from tokenizers import Tokenizer

    bytes_of = {chr(c): c for c in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    for c in range(256):
        if c not in bytes_of.values():
            bytes_of[chr(256 + sum(value > 255 for value in map(ord, bytes_of)))] = c
    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    rows = []
    for text in texts:
        want = f" {text or ''}".encode()
        a = [(i, bytes(bytes_of[c] for c in first.id_to_token(i))) for i in first.encode(f" {text or ''}", add_special_tokens=False).ids]
        b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace(MARK, " ").encode())
             for i in pieces.encode(text or "")]
        if not text or any(b"".join(token for _, token in side) != want for side in (a, b)):
            rows.append([])
            continue
        groups, sides, ends = [], ([], []), [0, 0]
        a, b = a[::-1], b[::-1]
        while a or b:
            side = 0 if ends[0] <= ends[1] and a else 1
            i, token = (a, b)[side].pop()
            ends[side] += len(token)
            sides[side].append(i)
            if ends[0] == ends[1]:
                groups.append(sides)
                sides = ([], [])
        rows.append(groups)
    counts = Counter(pair for groups in rows for pair in {(i, j) for a, b in groups for i in a for j in b})
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    result = []
    for groups in rows:
        links = [(i, j) for a, b in groups for i in a for j in b]
        result.append((sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                       sum(counts[link] == best[link[0]] for link in links), sum(counts[link] for link in links),
                       ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)))
    return result


@pytest.mark.parametrize("size", [1 << 16, 20])
def test_alignment_matches_brute_force(spark, pieces, size):
    draw = random.Random(3)
    texts = odd_texts() + ["中文测试。" * 40, "a" * 200, " " * 100 + "b", " ".join("".join(draw.choices("etaoin", k=5)) for _ in range(300))]
    got = {r.doc_id: r for r in with_link_counts(aligned_tokens(documents(spark, texts), size=size)).collect()}
    want = brute_force_alignment(texts, pieces)
    assert len(got) == len(texts)
    for i, row in enumerate(want):
        assert (got[i].n_a, got[i].n_b, got[i].n_groups, got[i].n_links, got[i].n_best, got[i].count_sum, got[i].groups) == row, texts[i]


def test_alignment_of_no_documents(spark):
    assert with_link_counts(aligned_tokens(documents(spark, []))).count() == 0


def test_packing_very_long_white_space(spark):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a" + " " * 2_000_000 + "b  c", "x" + "\n" * 300_001, " \t" * 100_000 + "y"]
    rows = packed_sequences(documents(spark, texts)).select("doc_id", "start", "token_ids").collect()
    for i, text in enumerate(texts):
        found = b"".join(r.token_ids for r in sorted(rows, key=lambda r: r.start) if r.doc_id == i)
        assert np.frombuffer(found, np.uint32).tolist() == encoder.encode(text, add_special_tokens=False).ids + [0]

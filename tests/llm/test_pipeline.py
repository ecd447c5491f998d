"""Every stage of the corpus pipeline on small tables with odd rows; texts and credentials are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

# Extra columns have the names that stages would give their own.
COLUMNS = "doc_id long, text string, source string, lang string, _Row_key string, copies int, copy int, live string, text_key string, shared_id int"


def table(spark, rows):
    """(doc_id, text, source) rows with further columns."""
    return spark.createDataFrame([(*row, "en", "r", 1, 2, "l", "k", 3) for row in rows], COLUMNS)


def prose(words, seed):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(3000)}" for _ in range(words))


def kept(result, docs):
    assert result.columns == docs.columns
    return Counter((r.doc_id, r.text) for r in result.collect())


ODD = [(None, None, None), (None, "", "a"), (None, prose(40, 1), "a"), (None, prose(40, 2), "a"), (7, prose(50, 3), "a"), (7, prose(50, 4), "b")]


def test_toxic_documents_go(spark, tmp_path):
    clean = [(i, prose(60, 100 + i), "a") for i in range(200)]
    toxic = [(1000 + i, f"{prose(20, 400 + i)} you vile grubnik {prose(20, 700 + i)}", "a") for i in range(200)]
    docs = table(spark, clean + toxic + ODD)
    labels = [(i, 1, 0) for i, _, _ in clean[:150]] + [(i, 0, 1) for i, _, _ in toxic[:150]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert kept(pipeline.remove_toxic(spark, docs, str(tmp_path)), docs) == Counter((i, t) for i, t, _ in clean + ODD)


def test_one_near_copy_stays(spark):
    base = prose(200, 9)
    copies = [(3, base, "a"), (2, base + " end", "b"), (9, "start " + base, "a"), (9, base, "a"), (None, base, "a")]
    docs = table(spark, copies + ODD + ODD[2:])
    assert kept(pipeline.remove_near_copies(spark, docs, ""), docs) == Counter([(2, base + " end")] + [(i, t) for i, t, _ in ODD])


def test_live_secrets_are_cut_out(spark):
    rows = [(1, "password = hunter2secret9 x", "a"), (None, "password = hunter3secret9 y", "a"), *ODD]
    docs = table(spark, rows)
    result = kept(pipeline.redact_secrets(spark, docs, ""), docs)
    assert sum(result.values()) == len(rows) and all(result[i, t] == 1 for i, t, _ in ODD)
    assert not any("secret9" in (text or "") for _, text in result)


def test_sources_are_mixed(spark):
    rows = ODD + [(100 + i, prose(100, i), "ab"[i % 2]) for i in range(300)]
    docs = table(spark, rows)
    result = kept(pipeline.mix_sources(spark, docs, ""), docs)
    assert set(result) <= {(i, t) for i, t, _ in rows} and max(result.values()) <= 2
    assert result[None, None] == result[None, ""] == 1
    size = sum(len((t or "").split()) for _, t, _ in rows)
    assert sum(n * len((t or "").split()) for (_, t), n in result.items()) == pytest.approx(1.5 * size, rel=0.1)


def test_all_documents_are_packed(spark):
    docs = table(spark, ODD)
    rows = pipeline.pack_sequences(spark, docs, "").collect()
    assert Counter(r.doc_id for r in rows if r.start == 0) == Counter(i for i, _, _ in ODD)


def test_empty_table(spark):
    docs = table(spark, [(1, "x", "a")]).where("false")
    for stage in (pipeline.remove_near_copies, pipeline.redact_secrets, pipeline.mix_sources, pipeline.pack_sequences):
        assert stage(spark, docs, "").count() == 0

"""The vector join against all pairs, and archives written and read back; rows made up for the tests."""

from __future__ import annotations

import gzip
import os

import numpy as np
from pyspark.sql import functions as F

from tallyport.llm.components import connected_components
from tallyport.llm.scratch import stored
from tallyport.llm.vector_join import BLOCKS, block_pairs, similar_vectors
from tallyport.llm.warc import payload_digest, register_warc, with_revisits


def test_similar_vectors(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(20, 16))
    rows = [centres[k % 20] + draw.normal(size=16) * 0.12 for k in range(1500)]
    rows += [3 * rows[5], rows[6], rows[6], np.zeros(16)]
    vectors = np.array(rows, np.float32).tolist() + [None, [], [1.0], [float("nan")] * 16, [None] * 16]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").withColumn("node", F.lit(1))
    sound = np.array(vectors[:1503])
    sound /= np.linalg.norm(sound, axis=1, keepdims=True)
    links = sound @ sound.T >= 0.95
    np.fill_diagonal(links, False)
    least = np.arange(len(sound))
    for _ in range(30):
        least = np.minimum(least, np.where(links, least[None, :], len(sound)).min(axis=1))
    want = {i: (0, i) for i in range(len(vectors))} | {i: (int(n), int(c)) for i, (n, c) in enumerate(zip(links.sum(axis=1), least))}
    assert links.sum() > 1000
    assert {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(table).collect()} == want
    assert similar_vectors(table.where("false")).count() == 0


def test_vectors_of_two_lengths(spark):
    rows = [[1.0, 0.0]] * 3 + [[0.0, 2.0, 0.0], [0.0, 1.0, 0.1], [1.0], [-1.0], [2.0], [1.0, 0.0, 0.0]]
    got = similar_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {
        0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (1, 3), 4: (1, 3), 5: (1, 5), 6: (0, 6), 7: (1, 5), 8: (0, 8)}


def test_blocks_are_paired_where_they_are_stored(spark, capsys):
    low = np.random.default_rng(2).normal(size=(40, 3))
    high = low + 0.5
    parts = {name: b"" for name in ("ids", "weights", "vectors", "leaves")}
    blocks = [{"block": k, **parts, "low": low[k].tolist(), "high": high[k].tolist()} for k in range(40)]
    pairs = block_pairs(stored(spark.createDataFrame(blocks, BLOCKS)), 1.0)
    gaps = np.maximum(np.maximum(low[:, None] - high[None], low[None] - high[:, None]), 0)
    near = {(i, j) for i, j in zip(*np.nonzero((gaps * gaps).sum(axis=2) <= 1.0)) if i <= j}
    assert 100 < len(near) < 820
    assert sorted((min(r.a, r.b), max(r.a, r.b)) for r in pairs.select("a", "b").collect()) == sorted(near)
    capsys.readouterr()
    pairs.explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" in plan and "Exchange" not in plan  # a block near to many others would be shuffled with each


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(5, k) for k in range(200, 300)] + [(1, 1), (7, 3), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {k: 100 for k in range(100, 141)} | {k: 5 for k in [5, *range(200, 300)]} | {3: 3, 7: 3}


def test_archive_round_trip(spark, scratch):
    register_warc(spark)
    payloads = [b"", b"<html>\r\n\r\n</html>", b"same", b"same", None, b"x" * 300_000, "é".encode()]
    pages = spark.createDataFrame([(i, f"https://example.com/{i} ", p) for i, p in enumerate(payloads)], "id long, target_uri string, payload binary")
    path = os.path.join(scratch, "archive")
    with_revisits(pages).repartition(3).write.format("warc").mode("append").save(path)
    rows = {int(r.record_id[9:]): r for r in spark.read.format("warc").option("verify", "true").load(path).collect()}
    first = [(payloads.index(p) if p else 0) for p in payloads]
    for i, payload in enumerate(payloads):
        own = first[i] == i
        assert rows[i].payload_length == len(payload or b"") and rows[i].payload_digest == payload_digest(payload or b"")
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if own else ("revisit", f"urn:page:{first[i]}"))
        assert rows[i].payload == (payload if own else None)
    revisits = spark.read.format("warc").schema("record_id string, record_type string").load(path).where("record_type = 'revisit'")
    assert revisits.count() == 2

    # The same records without the length field of this writer, and uncompressed.
    plain = b"".join(gzip.decompress(open(os.path.join(path, f), "rb").read()) for f in sorted(os.listdir(path)) if f.endswith(".gz") and f[0] != ".")
    for name, data in (("other.warc", plain), ("other.warc.gz", gzip.compress(plain[:plain.index(b"WARC/1.1", 9)]))):
        folder = os.path.join(scratch, name)
        os.mkdir(folder)
        with open(os.path.join(folder, name), "wb") as file:
            file.write(data)
    assert {r.record_id: r.payload for r in spark.read.format("warc").load(os.path.join(scratch, "other.warc")).collect()} == {
        r.record_id: r.payload for r in rows.values()}
    assert spark.read.format("warc").load(os.path.join(scratch, "other.warc.gz")).count() == 1

"""Near copies of documents by MinHash with b-bit signatures.

Every document's set of word shingles gives 128 minima. Bands of four minima make documents meet as
candidates; of each minimum only the low four bits are kept, packed into eight longs. The share of
equal packed values, corrected for the ones that agree by chance, estimates the similarity of two
sets and rules out most candidates; the rest are confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallyport.llm.components import connected_components
from tallyport.llm.scratch import stored
from tallyport.llm.texts import restore, squeezed
from tallyport.llm.words import Words, mix, shingles, slices

HASHES, ROWS, BITS = 128, 4, 4
BANDS = HASHES // ROWS
#: Candidates stay while their estimate is above the threshold less this many standard errors.
ERRORS = 5
#: Shingles in a part of a family that is compared in blocks; every node counts as NODE more.
BLOCK, NODE = 1 << 20, 500
SIGNATURES = "id long, n_shingles long, set_key binary, signature array<long>, bands array<long>"


def minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The least value of each of the HASHES permutations, per set (rows) that begins at ``starts``."""
    draw = np.random.default_rng(7)
    factors = draw.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = draw.integers(0, 1 << 32, HASHES, np.uint32)
    low = (values >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat((low ^ s) * f, starts) for f, s in zip(factors, shifts)], axis=1)


def packed(least: np.ndarray) -> np.ndarray:
    """The low BITS of each minimum as bit planes: HASHES / 64 longs for every bit position."""
    planes = [np.packbits((least >> np.uint32(bit)) & np.uint32(1), axis=1) for bit in range(BITS)]
    return np.concatenate(planes, axis=1).view(np.int64)


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, from the full minima and the band's number."""
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(least), BANDS)).copy()
    for row in range(ROWS):
        key = mix(key * np.uint64(31) + least[:, row::ROWS].astype(np.uint64))
    return key.view(np.int64)


def distinct_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    values, first = shingles(Words(column, lower=True), size)
    return [np.unique(values[a:b]) for a, b in zip(first[:-1], first[1:])]


def _signatures(batches, size: int):
    for whole in batches:
        for batch in slices(whole, 1):
            sets = distinct_sets(batch.column(1), size)
            full = [i for i, s in enumerate(sets) if len(s)]
            if not full:
                continue
            counts = np.array([len(sets[i]) for i in full])
            least = minima(np.concatenate([sets[i] for i in full]), np.concatenate(([0], np.cumsum(counts)[:-1])))
            longs = lambda x: pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(full)), pa.array(counts, pa.int64()),
                pa.array([hashlib.blake2b(sets[i], digest_size=16).digest() for i in full], pa.binary()),
                longs(packed(least)), longs(band_keys(least))],
                names=["id", "n_shingles", "set_key", "signature", "bands"])


def _sets(batches, size: int):
    for whole in batches:
        for batch in slices(whole, 1, 1 << 19):
            sets = distinct_sets(restore(batch.column(1)), size)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.view(np.int64) for s in sets],
                                                                        pa.list_(pa.int64()))], names=["id", "set"])


def estimate(a: str, b: str) -> Column:
    """Similarity of two packed signatures: equal values by bit counts, less those equal by chance."""
    words = HASHES // 64
    differ = None
    for word in range(words):
        planes = [F.col(a)[p * words + word].bitwiseXOR(F.col(b)[p * words + word]) for p in range(BITS)]
        either = planes[0]
        for plane in planes[1:]:
            either = either.bitwiseOR(plane)
        differ = F.bit_count(either) if differ is None else differ + F.bit_count(either)
    chance = 2.0 ** -BITS
    return ((1 - differ / HASHES) - chance) / (1 - chance)


def alike(a: str, b: str, threshold_percent: int) -> Column:
    """Whether sizes and packed signatures leave the threshold possible for two sets."""
    share = threshold_percent / 100
    error = (share * (1 - share) / HASHES) ** 0.5 / (1 - 2.0 ** -BITS)
    return ((100 * F.least(f"{a}.n_shingles", f"{b}.n_shingles")
             >= threshold_percent * F.greatest(f"{a}.n_shingles", f"{b}.n_shingles"))
            & (estimate(f"{a}.signature", f"{b}.signature") >= share - ERRORS * error))


def _between(buckets: DataFrame, hubs: DataFrame, marks: DataFrame, families: DataFrame, threshold_percent: int) -> DataFrame:
    """Links (a, b) between families that share a bucket and hold an alike pair there, one for each two."""
    rows = (buckets.join(families, "node", "left").select("band", "node", F.coalesce("component", "node").alias("family")))
    of_hub = rows.join(hubs.withColumnRenamed("hub", "node"), ["band", "node"]).select("band", F.col("family").alias("hub_family"))
    several = stored(rows.join(of_hub, "band").where("family != hub_family").select("band").distinct())
    rows = stored(rows.join(of_hub, "band").join(several, "band", "left_semi").join(marks.withColumnRenamed("id", "node"), "node"))
    x, y = rows.where("family != hub_family").alias("x"), rows.alias("y")
    return (x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.family") != F.col("y.family"))
                   & alike("x", "y", threshold_percent))
            .select(F.col("x.family").alias("a"), F.col("y.family").alias("b")).distinct())


def common_counts(sets: list[np.ndarray], cells: int = 1 << 24) -> np.ndarray:
    """The size of the intersection of every two of the sets, by products of 0/1 matrices of ``cells`` cells."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1
    keep = shared[column]
    rows, column = rows[keep], (np.cumsum(shared) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, cells // len(sets))
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[rows[a:b], column[a:b] - start] = 1
        common += part @ part.T
    np.fill_diagonal(common, [len(s) for s in sets])
    return common.astype(np.int64)


def _block_links(block: pa.Table, threshold_percent: int) -> pa.Table:
    """(a, b) for every node b of the block that a chain of links ties to an earlier node a."""
    ids = block.column("node").to_numpy()
    column = block.column("set").combine_chunks()
    ends, values = column.offsets.to_numpy(), column.values.to_numpy()
    sizes = np.diff(ends)
    common = common_counts([values[a:b] for a, b in zip(ends[:-1], ends[1:])])
    linked = 100 * common >= threshold_percent * (sizes[:, None] + sizes[None, :] - common)
    waiting, first, second = np.ones(len(ids), bool), [], []
    for root in range(len(ids)):
        if not waiting[root]:
            continue
        waiting[root] = False
        reached = np.array([root])
        while len(reached):
            reached = np.flatnonzero(linked[reached].any(axis=0) & waiting)
            waiting[reached] = False
            first.append(np.full(len(reached), ids[root]))
            second.append(ids[reached])
    return pa.table({"a": np.concatenate(first), "b": np.concatenate(second)})


def _joined_in_blocks(families: DataFrame, groups: DataFrame, sets: DataFrame, marks: DataFrame,
                      threshold_percent: int) -> DataFrame:
    """Pairs (a, b) that tie together what links on full sets connect within families of several components.

    A family is split into parts of about BLOCK shingles. Parts of the largest component meet all
    other parts but not each other.
    """
    nodes = (families.select("node", F.col("component").alias("family")).join(groups, "node", "left")
             .join(marks.select(F.col("id").alias("node"), "n_shingles"), "node")
             .select("node", "family", F.coalesce("component", "node").alias("component"),
                     (F.col("n_shingles") + NODE).alias("weight")))
    parts = (nodes.groupBy("family", "component").agg(F.sum("weight").alias("weight")).groupBy("family")
             .agg(F.max(F.struct("weight", "component")).alias("main"), F.sum("weight").alias("weight"),
                  F.count("*").alias("n")).where("n > 1"))
    small = F.col("weight") <= BLOCK
    parts = parts.select("family", F.col("main.component").alias("main"),
                         F.when(small, 1).otherwise(F.ceil((F.col("weight") - F.col("main.weight")) / BLOCK)).alias("others"),
                         F.when(small, 0).otherwise(F.ceil(F.col("main.weight") / BLOCK)).alias("mains"))
    in_main = (F.col("component") == F.col("main")) & (F.col("mains") > 0)
    draw = F.xxhash64("node")
    placed = nodes.join(parts, "family").select(
        "family", "node",
        F.when(in_main, F.col("others") + F.pmod(draw, "mains")).otherwise(F.pmod(draw, "others")).alias("part"),
        F.explode(F.sequence(F.lit(0), F.when(in_main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1))
        .alias("other"))
    placed = placed.select("family", "node", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))

    def links(block: pa.Table) -> pa.Table:
        return _block_links(block, threshold_percent)

    return (placed.join(sets.withColumnRenamed("id", "node"), "node").groupBy("family", "i", "j")
            .applyInArrow(links, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    threshold_percent: int = 80) -> DataFrame:
    """Groups of near copies: (id_col, n_shingles, component_id, kept) for every row of ``docs``.

    ASCII letters are compared in lower case; a word is a run of anything but ASCII white space; a
    text of fewer words than a shingle counts as one shingle. Two documents are linked if the
    intersection of their shingle sets is at least ``threshold_percent`` of the union.
    ``component_id`` is the smallest id reachable over links, ``kept`` marks the row that has it.
    Texts that are null or hold no word are linked with nothing. Repeated rows of one id count as
    one document. Other columns of ``docs`` are not read.

    Documents with equal sets are one node. The nodes of a band's bucket are compared with one hub,
    the smallest; those that their signatures leave possible form families, and every link lies
    within a family. Links to hubs are confirmed first. A family that they leave in several
    components is compared on full sets in blocks, all but its largest component with everything,
    and a block returns only which nodes belong together, never its pairs.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    prints = stored(texts.where("text IS NOT NULL").mapInArrow(partial(_signatures, size=shingle_words), SIGNATURES))
    first = prints.groupBy("set_key").agg(F.min("id").alias("node"))
    members = stored(prints.select("id", "n_shingles", "set_key").join(first, "set_key")
                     .groupBy("id").agg(F.min("node").alias("node"), F.max("n_shingles").alias("n_shingles")))
    nodes = prints.join(members.where("id = node").select("id"), "id", "left_semi").dropDuplicates(["id"])
    in_bands = nodes.select(F.explode("bands").alias("band"), F.col("id").alias("node"))
    shared = in_bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    buckets = stored(in_bands.join(shared, "band"))
    active = buckets.select(F.col("node").alias("id")).distinct()
    marks = stored(nodes.select("id", "n_shingles", "signature").join(active, "id", "left_semi"))
    sets = stored(texts.select("id", squeezed("text").alias("text")).join(active, "id", "left_semi").dropDuplicates(["id"])
                  .mapInArrow(partial(_sets, size=shingle_words), "id long, set array<long>"))

    hubs = buckets.groupBy("band").agg(F.min("node").alias("hub"))
    pairs = buckets.join(hubs, "band").where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b"))
    possible = stored(pairs.distinct().join(marks.alias("x"), F.col("a") == F.col("x.id"))
                      .join(marks.alias("y"), F.col("b") == F.col("y.id"))
                      .where(alike("x", "y", threshold_percent)).select("a", "b"))

    both = (possible.join(sets.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    links = stored(both.where(100 * common >= threshold_percent * (F.size("set_a") + F.size("set_b") - common))
                   .select("a", "b"))
    groups = stored(connected_components(links))

    families = stored(connected_components(possible.union(_between(buckets, hubs, marks, connected_components(possible),
                                                                   threshold_percent))))
    joined = _joined_in_blocks(families, groups, sets, marks, threshold_percent)
    groups = stored(connected_components(links.union(joined)))

    found = (members.join(groups, "node", "left")
             .select(F.col("id"), "n_shingles", F.coalesce("component", "node").alias("component_id")))
    result = texts.select("id").join(found, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))
    return result.withColumn("kept", F.col(id_col) == F.col("component_id"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=3, threshold_percent=85)

"""Passages that repeat anywhere in the corpus, found in compressed text indexes.

Equal passages are brought together first. Of every window of words one short sequence, its anchor,
is chosen by a hash; equal windows have equal anchors, so a window whose anchor occurs once cannot
repeat. The stretches around anchors that do repeat are dealt to shards by anchor. A shard indexes
its stretches (an FM-index: the Burrows-Wheeler transform in a wavelet matrix) and then runs every
stretch through the index backwards, which gives, from each word, the longest match that also begins
earlier in the corpus. Matches of a window or more are what repeats. Where very many stretches differ
around one anchor, they are first cut into pieces with longer anchors, most of which occur once.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyport.llm.scratch import stored
from tallyport.llm.texts import restore, squeezed
from tallyport.llm.words import MULTIPLIER, Words, mix, slices

#: Words in an anchor, and bytes kept of a word's hash in a stretch.
ANCHOR, BYTES = 6, 6
#: Stretches around one anchor that an index takes; where there are more, their anchors are made longer.
MOST_STRETCHES = 1000
#: Words of stretches that one index takes.
INDEXED = 1 << 19


def anchors(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """(text, first window, its words before the anchor, number of windows, anchor hash) for runs of
    windows with one anchor."""
    h, first = words.hashes, words.first
    n = len(h) - window + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64))
    rolled = np.zeros(len(h) - ANCHOR + 1, np.uint64)
    for k in range(ANCHOR):
        rolled = rolled * np.uint64(MULTIPLIER) + h[k:len(h) - ANCHOR + 1 + k]
    # The place is kept in the lowest bits, so that the least value also says where it is; a window
    # that holds the least sequence twice takes the first of them.
    rolled = mix(rolled)
    best, at, span = rolled.copy(), np.arange(len(rolled)), 1
    while span < window - ANCHOR + 1:
        step = min(span, window - ANCHOR + 1 - span)
        later = best[step:] < best[:-step]
        at = np.where(later, at[step:], at[:-step])
        best = np.minimum(best[step:], best[:-step])
        span += step
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = text[:n] == text[window - 1:]
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (at[1:] != at[:-1]) | (text[1:n] != text[:n - 1])
    starts = np.flatnonzero(new)
    stop = np.flatnonzero(inside & np.append(~inside[1:] | new[1:], True)) + 1
    return text[starts], starts - first[text[starts]], at[starts] - starts, stop - starts, best[starts]


def _anchors(batches, window: int, places: bool):
    for whole in batches:
        for batch in slices(whole, 1):
            text, start, before, n, key = anchors(Words(batch.column(1)), window)
            columns = {"anchor": pa.array(key.view(np.int64))}
            if places:
                columns |= {"id": batch.column(0).take(pa.array(text)), "place": pa.array(start << 16 | before << 8 | n)}
            yield pa.RecordBatch.from_pydict(columns)


def _stretches(batches, window: int):
    """The stretches of words around repeated anchors, each with a digest of its words.

    A stretch that stood further up in the same text has no digest. The words themselves, as bytes of
    their hashes, come only with the first stretch of a digest in the task. Texts must come by rising id:
    then the first stretch of a digest in the corpus has its words.
    """
    known: set[bytes] = set()
    for whole in batches:
        for packed in slices(whole, 1, 1 << 19):
            words = Words(restore(packed.column(1)))
            data = np.ascontiguousarray(words.hashes.view(np.uint8).reshape(-1, 8)[:, :BYTES]).tobytes()
            rows = []
            for doc, first, spots in zip(packed.column(0).to_pylist(), words.first.tolist(), packed.column(2).to_pylist()):
                above: set[bytes] = set()
                for place, anchor in sorted((spot["place"], spot["anchor"]) for spot in spots):
                    start, before, length = place >> 16, place >> 8 & 255, (place & 255) + window - 1
                    piece = data[(first + start) * BYTES:(first + start + length) * BYTES]
                    digest = hashlib.blake2b(piece, digest_size=16).digest()
                    if digest in above:
                        rows.append((None, doc, start, length, None, None, None))
                        continue
                    above.add(digest)
                    new = digest not in known
                    known.add(digest)
                    rows.append((digest, doc, start, length, *((before, anchor, piece) if new else (None, None, None))))
            if rows:
                kinds = [pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=["digest", "id", "start", "length", "before", "anchor", "words"])


class WaveletMatrix:
    """How often a symbol occurs before a position, for many of both at once."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max()).bit_length())
        self.levels = []
        for bit in range(self.bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            padded = np.zeros((len(ones) // 64 + 1) * 64, bool)
            padded[:len(ones)] = ones
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int32)[:-1]))
            self.levels.append((packed, before.astype(np.int32), len(ones) - int(ones.sum())))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences before ``low`` and before ``high``, as places in the last level's order."""
        at = np.stack([low, high])
        start = np.zeros_like(low)
        for level, (packed, before, zeros) in enumerate(self.levels):
            word = np.stack([*at, start])
            inside = packed[word >> 6] & ((np.uint64(1) << (word & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[word >> 6] + np.bitwise_count(inside)
            moved = np.where(symbol >> (self.bits - 1 - level) & 1, zeros + ones, word - ones)
            at, start = moved[:2], moved[2]
        return at[0] - start, at[1] - start


class TextIndex:
    """An FM-index of symbols above 0; 0 ends a stretch. ``depth`` is the longest match it finds."""

    def __init__(self, text: np.ndarray, depth: int):
        rank, span = text.astype(np.int64), 1
        while span < depth:
            key = rank * (int(rank.max()) + 2)
            key[:-span] += rank[span:] + 1
            order = np.argsort(key, kind="stable")
            new = np.ones(len(key), np.int64)
            new[0] = 0
            new[1:] = key[order[1:]] != key[order[:-1]]
            rank[order] = np.cumsum(new)
            span *= 2
        self.size, self.first = len(text), np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.matrix = WaveletMatrix(text[order - 1])
        self.least = [order.astype(np.int32)]  # of 2**k consecutive suffixes, the one that begins first
        while 2 << (len(self.least) - 1) <= self.size:
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with ``symbol`` and go on as those from ``low`` to ``high``."""
        below, above = self.matrix.rank(symbol, low, high)
        return self.first[symbol] + below, self.first[symbol] + above

    def earliest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where the first suffix from ``low`` to ``high`` (never empty) begins in the text."""
        level = np.frexp((high - low).astype(float))[1] - 1
        result = np.empty(len(low), np.int64)
        for k in np.unique(level):
            own = level == k
            result[own] = np.minimum(self.least[k][low[own]], self.least[k][high[own] - (1 << k)])
        return result


def earlier_matches(text: np.ndarray, begins: np.ndarray, ends: np.ndarray, window: int):
    """(stretch, start, end) of the longest matches of at least ``window`` words, within stretches,
    that also begin earlier in the text."""
    if not len(begins):
        return np.zeros((3, 0), int)
    index = TextIndex(text, int((ends - begins).max()) + 1)
    lane = np.arange(len(begins))
    end, start = ends.copy(), ends.copy()
    low, high = np.zeros(len(lane), np.int64), np.full(len(lane), index.size)
    found = []
    while len(lane):
        more = start > begins[lane]
        below, above = low.copy(), high.copy()
        below[more], above[more] = index.extend(text[start[more] - 1], low[more], high[more])
        grows = more.copy()
        grows[more] = index.earliest(below[more], above[more]) < start[more] - 1
        low, high, start = np.where(grows, below, low), np.where(grows, above, high), start - grows
        done = ~grows
        if done.any():
            match = done & (end - start >= window)
            found.append(np.stack([lane[match], start[match], end[match]]))
            # Windows not seen yet begin before the match, or end before its end.
            end = np.where(match, start - 1 + window, np.where(done, end - 1, end))
            start, low, high = np.where(done, end, start), np.where(done, 0, low), np.where(done, index.size, high)
            left = ~done | (end - begins[lane] >= window)
            lane, end, start, low, high = lane[left], end[left], start[left], low[left], high[left]
    return np.concatenate(found, axis=1) if found else np.zeros((3, 0), int)


def _matches(batches, window: int):
    """Words of a shard's stretches that repeat; rows come sorted by anchor, which no index splits."""

    def searched(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.sort_by([("id", "ascending"), ("start", "ascending")])
        first = {words: k for k, words in reversed(list(enumerate(rows["words"].to_pylist())))}  # each task sent its own
        rows = rows.take(pa.array(sorted(first.values())))
        _, own, n = np.unique(rows["anchor"].to_numpy(), return_inverse=True, return_counts=True)
        rows = rows.filter(pa.array(n[own] > 1))  # the windows of one stretch all differ
        lengths = rows["length"].to_numpy()
        data = np.zeros((lengths.sum(), 8), np.uint8)
        data[:, :BYTES] = np.frombuffer(b"".join(rows["words"].to_pylist()), np.uint8).reshape(-1, BYTES)
        _, symbols = np.unique(data.view(np.uint64).ravel(), return_inverse=True)
        begins = np.cumsum(lengths + 1) - lengths - 1
        text = np.zeros(lengths.sum() + len(lengths), np.int64)
        text[np.arange(len(symbols)) + np.repeat(np.arange(len(lengths)), lengths)] = symbols + 1
        lane, start, end = earlier_matches(text, begins, begins + lengths, window)
        offset = rows["start"].to_numpy()[lane] - begins[lane]
        return pa.RecordBatch.from_arrays([pa.array(rows["id"].to_numpy()[lane]), pa.array(start + offset), pa.array(end + offset)],
                                          names=["id", "start", "end"])

    held, size = [], 0
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        size += int(np.sum(batch.column("length").to_numpy()))
        if size >= INDEXED:
            rows = pa.concat_tables(held)
            keys = rows["anchor"].to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
            totals, last = np.cumsum(rows["length"].to_numpy()), 0
            for cut in cuts[1:]:
                if totals[cut - 1] - (totals[last - 1] if last else 0) >= INDEXED:
                    yield searched(rows.slice(last, cut - last))
                    last = cut
            held = [rows.slice(last)]
            size = int(totals[-1] - (totals[last - 1] if last else 0))
    if size:
        yield searched(pa.concat_tables(held))


def pieces(stretches: DataFrame, window: int, most: int) -> DataFrame:
    """``stretches`` cut into pieces of at most ``most`` windows (a power of two), each under a longer anchor.

    Windows are grouped by the number of words before the anchor, so equal windows come into equal
    groups. The words that all windows of a group share are its anchor.
    """
    cut = F.expr(f"least(length - {window - 1}, before % {most} + 1)")
    parts = (stretches.withColumn("cut", cut)
             .withColumn("part", F.explode(F.expr(f"""filter(array(
                 struct(0 AS skipped, cut AS n), struct(cut AS skipped, length - {window - 1} - cut AS n)), p -> p.n > 0)""")))
             .select("id", (F.col("start") + F.col("part.skipped")).alias("start"), (F.col("part.n") + window - 1).alias("length"),
                     (F.col("before") - F.col("part.skipped")).alias("before"),
                     F.expr(f"substring(words, part.skipped * {BYTES} + 1, (part.n + {window - 1}) * {BYTES})").alias("words")))
    shared = f"{window} - least({most - 1}, {window - ANCHOR} - before + before % {most})"
    return parts.withColumn("anchor", F.expr(f"xxhash64(substring(words, before % {most} * {BYTES} + 1, ({shared}) * {BYTES}))"))


def uncrowded(stretches: DataFrame, window: int) -> tuple[DataFrame, DataFrame | None]:
    """(stretches of which at most MOST_STRETCHES share an anchor, the (id, start, end) of pieces that repeat).

    Around a crowded anchor, stretches are halved and equal pieces merged until few share an anchor. In
    the end a piece is one window, and its anchor the whole of it. A passage in very many texts sends
    one row per task.
    """
    most, few, repeated = 1 << (window - ANCHOR).bit_length(), None, None
    columns = ["anchor", "id", "start", "length", "before", "words"]
    while True:
        crowded = stored(stretches.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > MOST_STRETCHES).select("anchor"))
        rest = stretches.join(crowded, "anchor", "left_anti").select(columns)
        few = rest if few is None else few.union(rest)
        if crowded.isEmpty():
            return few, repeated
        most //= 2
        cut = stored(pieces(stretches.join(crowded, "anchor", "left_semi"), window, most))
        firsts = stored(cut.groupBy("anchor", "words").agg(
            F.min(F.struct("id", "start", "length", "before")).alias("first"), F.count("*").alias("n")))
        later = (cut.join(firsts.where("n > 1").select("anchor", "words", "first"), ["anchor", "words"])
                 .where("id != first.id OR start != first.start")
                 .select("id", F.col("start").cast("long"), (F.col("start") + F.col("length")).cast("long").alias("end")))
        repeated = later if repeated is None else repeated.union(later)
        stretches = firsts.select("anchor", "first.*", "words")


def repeated_words(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, start, end): stretches of words, end exclusive, that windows cover which also begin earlier.

    A window is ``window`` consecutive words of one text, at least 12 and at most 200. It repeats if
    the same words also begin in a text with a smaller id, or further up in the same text. Stretches
    of a text may overlap. Ids must be unique; null texts and those shorter than a window have none.
    """
    if not 2 * ANCHOR <= window <= 200:
        raise ValueError("window must have 12 to 200 words")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    keys = texts.mapInArrow(partial(_anchors, window=window, places=False), "anchor long")
    common = stored(keys.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"))
    places = texts.mapInArrow(partial(_anchors, window=window, places=True), "anchor long, id long, place long")
    spots = stored(places.join(common, "anchor").groupBy("id").agg(F.collect_list(F.struct("anchor", "place")).alias("spots")))
    packed = texts.select("id", squeezed("text").alias("text"))
    stretches = stored(packed.join(spots, "id").sortWithinPartitions("id").mapInArrow(
        partial(_stretches, window=window), "digest binary, id long, start int, length int, before int, anchor long, words binary"))

    # Of equal stretches only the first need be searched; the others repeat from end to end.
    firsts = stored(stretches.where("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("first")))
    copies = (stretches.select("digest", "id", "start", "length").join(firsts, "digest", "left")
              .where("digest IS NULL OR id != first"))
    # The words are shuffled once, straight to their anchor; they bring their place along.
    few, repeated = uncrowded(stretches.where("words IS NOT NULL"), window)
    shards = few.repartition("anchor").sortWithinPartitions("anchor")
    found = shards.mapInArrow(partial(_matches, window=window), "id long, start long, end long")
    if repeated is not None:
        found = found.union(repeated)
    return found.union(copies.select("id", F.col("start").cast("long"), (F.col("start") + F.col("length")).cast("long")))


def _kept(batches):
    for whole in batches:
        for batch in slices(whole, 1, 1 << 19):
            totals, removed, texts = [], [], []
            for text, stretches in zip(restore(batch.column(1)), batch.column(2).to_pylist()):
                words = (text.as_py() or "").encode().split()
                change = np.zeros(len(words) + 1, np.int64)
                for stretch in stretches or ():
                    change[stretch["start"]] += 1
                    change[stretch["end"]] -= 1
                if stretches:
                    keep = (np.cumsum(change[:-1]) == 0).tolist()
                    kept = [word for word, stays in zip(words, keep) if stays]
                else:
                    kept = words
                totals.append(len(words))
                removed.append(len(words) - len(kept))
                texts.append(b" ".join(kept).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals), pa.array(removed), pa.array(texts, pa.string())],
                                             names=["id", "n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_words, n_removed, kept) for every row: its text without the words that repeat.

    ``kept`` joins the remaining words by one space; it is empty for a null text. What repeats is
    judged on the input (see ``repeated_words``), so the first copy of a passage always stays.
    """
    stretches = stored(repeated_words(docs, window, id_col, text_col))
    removed = stretches.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("stretches"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), squeezed(F.col(text_col).cast("string")).alias("text"))
    return (texts.join(removed, "id", "left").mapInArrow(_kept, "id long, n_words long, n_removed long, kept string")
            .withColumnRenamed("id", id_col))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words that repeat earlier in the corpus in 20 or more, counted and removed."""
    kept = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

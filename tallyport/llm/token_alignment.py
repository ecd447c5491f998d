"""Which tokens of two tokenizers stand for the same bytes of a text.

Tokens of both cover a text from end to end. Bytes where a token of each ends cut them into groups, and
the tokens of a group are linked. A text is aligned in byte ranges. What is known of a range is a
fragment: tokens up to its first cut, which may belong to a group that began earlier, whole groups, and
tokens after its last cut. Two neighbouring fragments make one, in any order of joining, so the
fragments of a very long text are made by many tasks and joined in a tree.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyport.llm.packing import byte_ids, encoder
from tallyport.llm.piece_encoding import MARK, model_file, word_table
from tallyport.llm.scratch import stored
from tallyport.llm.words import slices

#: Letters of a byte range, and fragments that one step of the tree joins.
RANGE, FAN = 1 << 16, 8
#: A token in one number: the byte after it, and its id in the lowest bits.
BITS = 17
ID = (1 << BITS) - 1
#: Places where the first tokenizer starts anew whatever follows: before white space, and between letters
#: and marks. The second one starts anew before a run of its white-space marker.
CUT_A = re.compile(r"(?<=\S)(?=[ \t\n\r])|(?<=[A-Za-zぁ-ゖァ-ヺ一-龥])(?=[!-/:-@\[-`{-~、。！，])")
CUT_B = re.compile(f"(?<=[^ {MARK}])(?=[ {MARK}])")
PAIRS = "array<struct<a:int,b:int,links:long>>"
ALIGNED = f"id long, n_a long, n_b long, n_groups long, groups string, pairs {PAIRS}"
RANGES = "row long, id long, part long, start_a long, text_a string, start_b long, text_b string"
FRAGMENT = ("row long, id long, part long, valid boolean, cut boolean, head_a array<long>, head_b array<long>, "
            f"tail_a array<long>, tail_b array<long>, n_a long, n_b long, n_groups long, groups string, pairs {PAIRS}")


class Tokenizers:
    """Both tokenizers and the bytes of their tokens."""

    def __init__(self, ranks: bytes, model: bytes):
        self.a, self.b = encoder(ranks), word_table(model)
        self.bytes_a = [self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)]
        pieces = self.b.model.id_to_piece(list(range(self.b.model.vocab_size())))
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.model.is_byte(i) else p.replace(MARK, " ").encode()
                        for i, p in enumerate(pieces)]
        self.lengths = [np.array([len(token) for token in tokens]) for tokens in (self.bytes_a, self.bytes_b)]
        most = max(len(self.bytes_a), len(self.bytes_b))
        #: Ids in decimal, followed by what separates tokens, sides and groups.
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(most)]
        self.most = most

    def tokens_a(self, text: str, start: int = 0) -> tuple[np.ndarray, bool]:
        """The first tokenizer's tokens of a text that starts at a byte, and whether they give back its bytes."""
        ids = byte_ids(self.a, text, set())
        return self.placed(ids, 0, start), self.a.decode_bytes(ids.tolist()) == text.encode()

    def tokens_b(self, texts: list[str], starts: list[int]) -> list[tuple[np.ndarray, bool]]:
        """The same by the second one, for texts that each begin with a space."""
        found = [np.frombuffer(ids, np.uint32) for ids in self.b.segment([text.replace(" ", MARK) for text in texts])]
        return [(self.placed(ids, 1, start), b"".join(map(self.bytes_b.__getitem__, ids.tolist())) == text.encode())
                for ids, text, start in zip(found, texts, starts)]

    def placed(self, ids: np.ndarray, side: int, start: int) -> np.ndarray:
        ids = ids.astype(np.int64)
        return start + np.cumsum(self.lengths[side][ids]) << BITS | ids


@lru_cache(maxsize=1)
def tokenizers(ranks: bytes, model: bytes) -> Tokenizers:
    return Tokenizers(ranks, model)


def cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bytes where a token of each side ends."""
    return np.intersect1d(a >> BITS, b >> BITS, assume_unique=True)


def ragged(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of ``counts``, one after another."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


@dataclass
class Groups:
    """Whole groups: ``groups`` as ``a1,a2|b1;a3|b2,b3;`` and how often each two ids are linked."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: str = ""
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    links: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @classmethod
    def between(cls, ends: np.ndarray, a: np.ndarray, b: np.ndarray, known: Tokenizers) -> Groups:
        """The groups that end at ``ends``, of which no token of either side lies beyond the last."""
        if not len(ends):
            return cls()
        in_a, in_b = np.searchsorted(ends, a >> BITS), np.searchsorted(ends, b >> BITS)
        size_a, size_b = np.bincount(in_a, minlength=len(ends)), np.bincount(in_b, minlength=len(ends))
        until_a, until_b = np.cumsum(size_a), np.cumsum(size_b)
        written = np.empty(len(a) + len(b), np.int64)
        at = np.arange(len(a))
        written[at + (until_b - size_b)[in_a]] = (a & ID) + known.most * (at + 1 == until_a[in_a])
        at = np.arange(len(b))
        written[at + until_a[in_b]] = (b & ID) + 2 * known.most * (at + 1 == until_b[in_b])
        # Equal ids of a group are counted first, so that a long group makes no more pairs than it has ids.
        a, times_a = np.unique(in_a << BITS | a & ID, return_counts=True)
        b, times_b = np.unique(in_b << BITS | b & ID, return_counts=True)
        partners = np.bincount(b >> BITS, minlength=len(ends))
        first, partners = (np.cumsum(partners) - partners)[a >> BITS], partners[a >> BITS]
        i, j = np.repeat(np.arange(len(a)), partners), np.repeat(first, partners) + ragged(partners)
        return cls(len(in_a), len(in_b), len(ends), "".join(map(known.written.__getitem__, written.tolist())),
                   *summed((a[i] & ID) << BITS | b[j] & ID, times_a[i] * times_b[j]))

    def __add__(self, other: Groups) -> Groups:
        if not self.n_groups or not other.n_groups:
            return self if self.n_groups else other
        return Groups(self.n_a + other.n_a, self.n_b + other.n_b, self.n_groups + other.n_groups, self.groups + other.groups,
                      *summed(np.concatenate([self.pairs, other.pairs]), np.concatenate([self.links, other.links])))


def summed(pairs: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs)
    pairs = pairs[order]
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])) if len(pairs) else np.zeros(0, int)
    return pairs[first], np.add.reduceat(links[order], first) if len(pairs) else links


Side = tuple[np.ndarray, np.ndarray]
NONE = np.zeros(0, np.int64)


@dataclass
class Fragment:
    """What is known of a byte range: the tokens up to its first cut, whole groups, and the tokens after
    its last cut. Without a ``cut`` all tokens are in the head."""

    valid: bool
    cut: bool
    head: Side
    whole: Groups
    tail: Side

    @classmethod
    def of(cls, a: np.ndarray, b: np.ndarray, valid: bool, known: Tokenizers, closed: bool = False) -> Fragment:
        """The fragment of neighbouring tokens; with ``closed`` they begin where a group does, so none is open."""
        ends = cuts(a, b)
        if not len(ends):
            return cls(valid, closed, (NONE, NONE) if closed else (a, b), Groups(), (a, b) if closed else (NONE, NONE))
        first = [0, 0] if closed else [np.searchsorted(x >> BITS, ends[0], "right") for x in (a, b)]
        last = [np.searchsorted(x >> BITS, ends[-1], "right") for x in (a, b)]
        whole = Groups.between(ends[0 if closed else 1:], a[first[0]:last[0]], b[first[1]:last[1]], known)
        return cls(valid, True, (a[:first[0]], b[:first[1]]), whole, (a[last[0]:], b[last[1]:]))

    def then(self, after: Fragment, known: Tokenizers) -> Fragment:
        """This fragment and the one right after it as one."""
        open_tokens = self.tail if self.cut else self.head
        middle = Fragment.of(*[np.concatenate(side) for side in zip(open_tokens, after.head)], True, known, closed=self.cut)
        return Fragment(self.valid and after.valid, self.cut or middle.cut, self.head if self.cut else middle.head,
                        self.whole + middle.whole + after.whole, after.tail if after.cut else middle.tail)


def result_rows(names: dict[str, list], groups: list[Groups]) -> pa.RecordBatch:
    """Columns ``names`` and those of whole groups; of their last one the closing mark stays."""
    ends = np.cumsum([0, *[len(g.pairs) for g in groups]]).astype(np.int32)
    pairs = np.concatenate([NONE, *[g.pairs for g in groups]])
    links = pa.array(np.concatenate([NONE, *[g.links for g in groups]]))
    ids = [pa.array((x).astype(np.int32)) for x in (pairs >> BITS, pairs & ID)]
    columns = names | {name: [getattr(g, name) for g in groups] for name in ("n_a", "n_b", "n_groups", "groups")}
    columns["pairs"] = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([*ids, links], ["a", "b", "links"]))
    return pa.RecordBatch.from_pydict(columns)


def text_groups(fragment: Fragment, known: Tokenizers) -> Groups:
    """The groups of a whole text, none if a tokenizer does not give its bytes back."""
    if not fragment.valid:
        return Groups()
    whole = Groups.between(cuts(*fragment.head), *fragment.head, known) + fragment.whole
    return Groups(whole.n_a, whole.n_b, whole.n_groups, whole.groups[:-1], whole.pairs, whole.links)


def _align(batches, ranks: bytes, model: bytes):
    known = tokenizers(ranks, model)
    for whole in batches:
        for batch in slices(whole, 1):
            texts = [" " + text if text else "" for text in batch.column(1).to_pylist()]
            found = []
            for text, (b, right_b) in zip(texts, known.tokens_b(texts, [0] * len(texts))):
                a, right_a = known.tokens_a(text)
                found.append(text_groups(Fragment.of(a, b, right_a and right_b, known, closed=True), known))
            yield result_rows({"id": batch.column(0)}, found)


def ranges(text: str, size: int) -> Iterator[tuple[int, str, int, str]]:
    """(first byte, text) for each tokenizer of consecutive ranges of a text, about ``size`` letters long."""
    sides = []
    for cut in (CUT_A, CUT_B):
        at, side = 0, []
        while at < len(text):
            found = cut.search(text, at + size)
            end = found.start() if found else len(text)
            side.append(text[at:end])
            at = end
        sides.append(side)
    start_a = start_b = 0
    for k in range(max(map(len, sides))):
        text_a, text_b = (side[k] if k < len(side) else "" for side in sides)
        yield start_a, text_a, start_b, text_b
        start_a, start_b = start_a + len(text_a.encode()), start_b + len(text_b.encode())


def _ranges(batches, size: int):
    for whole in batches:
        for batch in slices(whole, 2):
            for row, doc, text in zip(*[column.to_pylist() for column in batch.columns]):
                for part, values in enumerate(ranges(" " + text, size)):
                    yield pa.RecordBatch.from_pylist([dict(zip(("row", "id", "part", "start_a", "text_a", "start_b", "text_b"),
                                                               (row, doc, part, *values)))])


def fragment_rows(keys: dict[str, list], fragments: list[Fragment]) -> pa.RecordBatch:
    sides = {f"{name}_{side}": pa.array([getattr(f, name)[k] for f in fragments], pa.list_(pa.int64()))
             for name in ("head", "tail") for k, side in enumerate("ab")}
    return result_rows(keys | {"valid": [f.valid for f in fragments], "cut": [f.cut for f in fragments]} | sides,
                       [f.whole for f in fragments])


def _fragments(batches, ranks: bytes, model: bytes):
    known = tokenizers(ranks, model)
    for batch in batches:
        for row in batch.to_pylist():
            a, right_a = known.tokens_a(row["text_a"], row["start_a"])
            (b, right_b), = known.tokens_b([row["text_b"]], [row["start_b"]])
            yield fragment_rows({name: [row[name]] for name in ("row", "id", "part")}, [Fragment.of(a, b, right_a and right_b, known)])


def fragment_of(row: dict) -> Fragment:
    """The fragment in a row that ``fragment_rows`` made."""
    sides = [np.array(row[name], np.int64) for name in ("head_a", "head_b", "tail_a", "tail_b")]
    pairs = np.array([pair["a"] << BITS | pair["b"] for pair in row["pairs"]], np.int64)
    links = np.array([pair["links"] for pair in row["pairs"]], np.int64)
    whole = Groups(row["n_a"], row["n_b"], row["n_groups"], row["groups"], pairs, links)
    return Fragment(row["valid"], row["cut"], tuple(sides[:2]), whole, tuple(sides[2:]))


def _joined(table: pa.Table, ranks: bytes, model: bytes) -> pa.Table:
    """Neighbouring fragments of one text as one."""
    known = tokenizers(ranks, model)
    rows = sorted(table.to_pylist(), key=lambda row: row["part"])
    whole = reduce(lambda one, other: one.then(other, known), map(fragment_of, rows))
    return pa.Table.from_batches([fragment_rows({"row": [rows[0]["row"]], "id": [rows[0]["id"]], "part": [rows[0]["part"] // FAN]}, [whole])])


def _finished(batches, ranks: bytes, model: bytes):
    known = tokenizers(ranks, model)
    for batch in batches:
        for row in batch.to_pylist():
            yield result_rows({"id": [row["id"]]}, [text_groups(fragment_of(row), known)])


def aligned_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks_path: str | None = None,
                   model_path: str | None = None, size: int = RANGE) -> DataFrame:
    """Every text's tokens by two tokenizers, in groups that stand for the same bytes.

    Side a is a byte-level vocabulary's rank file (``byte_bpe_50k.tiktoken`` by default), applied to the
    text after a space; side b a sentencepiece model (``piece_bpe_32k.model``), which adds that space
    itself. Special tokens' strings are plain text. Columns: id_col, ``n_a``, ``n_b`` (tokens),
    ``n_groups``, ``groups`` (``a1,a2|b1;a3|b2,b3``: decimal ids in order) and ``pairs``, the different
    pairs of ids that share a group with the number of token pairs that do.

    A text that is null or empty, or whose tokens do not spell it on one side, has no tokens: zeros, an
    empty string and no pairs. Every row gives one row; ids may repeat. Texts longer than ``size`` letters
    are aligned in ranges by several tasks; a stretch without a place to cut stays in one.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(ranks_path or os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        known = {"ranks": file.read(), "model": model_file(model_path)}
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    long = F.coalesce(F.length("text") > size, F.lit(False))
    short = texts.where(~long).mapInArrow(partial(_align, **known), ALIGNED)
    parts = (texts.where(long).select(F.monotonically_increasing_id().alias("row"), "id", "text")
             .mapInArrow(partial(_ranges, size=size), RANGES))
    fragments = stored(parts.repartition("row", "part").mapInArrow(partial(_fragments, **known), FRAGMENT))
    last = fragments.agg(F.max("part")).first()[0] or 0
    while last:
        fragments = stored(fragments.groupBy("row", F.floor(F.col("part") / FAN)).applyInArrow(lambda rows: _joined(rows, **known), FRAGMENT))
        last //= FAN
    return short.union(fragments.mapInArrow(partial(_finished, **known), ALIGNED)).withColumnRenamed("id", id_col)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned``, with ``pairs`` replaced by how common its links are in the corpus.

    A pair's count is the number of rows that hold it. ``n_links`` are a row's links, ``count_sum`` is the
    sum of their counts, and ``n_best`` are those whose count is the highest of their id on side a.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()))
    uses = rows.select("_row", F.explode("pairs").alias("pair")).select("_row", "pair.*")
    counts = stored(uses.groupBy("a", "b").agg(F.count("*").alias("n")))
    best = counts.groupBy("a").agg(F.max("n").alias("most"))
    scored = stored(counts.join(best, "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best")))
    # The pairs grow with the corpus, so they are never broadcast, not even while they are few.
    sums = uses.join(scored.hint("merge"), ["a", "b"]).groupBy("_row").agg(
        F.sum("links").alias("n_links"), F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("n")).alias("count_sum"))
    return (rows.drop("pairs").join(sums, "_row", "left").drop("_row")
            .fillna(0, ["n_links", "n_best", "count_sum"]))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens aligned between both tokenizers, with a digest of its groups."""
    groups = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = aligned_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet")).withColumn("groups", groups)
    return with_link_counts(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                            F.col("groups").alias("groups_sha256"))

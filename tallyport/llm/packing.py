"""Token sequences of a fixed length, packed best-fit decreasing.

Documents longer than a window are first cut into full windows. What is left of them goes, longest
first, to the open window with the least room that still takes it; a segment tree over the room left
finds that window. Each task packs its own documents, so no text moves between executors.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyport.llm.words import slices

PIECES = "id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
#: Windows that end a batch emptier than this are opened again for the next one.
FULL = 0.99
#: How the vocabulary splits a text before it merges bytes, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
#: A run of white space that the splitting pattern cannot take in one step, up to where it would end it.
GAP = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONGEST_GAP = 100_000
LONG_GAP = re.compile(f"(?<!{GAP}){GAP}{{{LONGEST_GAP},}}(?={GAP}|\\Z)")


@lru_cache(maxsize=1)
def encoder(ranks: bytes):
    """The byte-level tokenizer of a rank file, one for all tasks of a worker process."""
    import tiktoken

    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=known, special_tokens={SPECIAL: len(known)})


def byte_ids(encoding, text: str, special: str | set = "all") -> np.ndarray:
    """The ids of a whole text. Strings of ``special`` tokens in it are those tokens, others plain text."""
    encode = partial(encoding.encode_to_numpy, allowed_special=special, disallowed_special=())
    parts, at = [], 0
    for gap in LONG_GAP.finditer(text) if len(text) >= LONGEST_GAP else ():
        parts += [encode(text[at:gap.start()]), encoding._encode_single_piece(gap[0])]
        at = gap.end()
    return np.concatenate([*parts, encode(text[at:])]).astype("<u4")


class OpenWindows:
    """Open windows by the room they have left, under a segment tree of which rooms occur."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.occurs = bytearray(2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        node = self.leaves + room
        while node and not self.occurs[node]:
            self.occurs[node] = 1
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """(room, window) of the window with the least room of at least ``length``; it is no longer open."""
        node = self.leaves + length
        while not self.occurs[node]:  # up to the first tree part to the right that has a window
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.occurs[2 * node] else 2 * node + 1
        room = node - self.leaves
        window = self.windows[room].pop()
        if not self.windows[room]:
            self.occurs[node] = 0
            while node > 1 and not self.occurs[node ^ 1]:
                node >>= 1
                self.occurs[node] = 0
        return room, window


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """The numbers of the pieces in each window, for pieces of ``lengths`` up to ``size``."""
    windows: list[list[int]] = []
    free = OpenWindows(size)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = free.take_tightest(lengths[i])
        if found is None:
            found = size, len(windows)
            windows.append([])
        room, window = found
        windows[window].append(i)
        if room > lengths[i]:
            free.add(room - lengths[i], window)
    return windows


def _pack(batches, ranks: bytes, size: int, end_id: int):
    encoding, ended = encoder(ranks), np.array([end_id], "<u4").tobytes()
    sequence = TaskContext.get().partitionId() << 36
    waiting: list[tuple] = []

    def packed(pieces: list[tuple], last: bool):
        """Rows of the windows that are done; the pieces of the others wait for more."""
        nonlocal sequence, waiting
        rows, waiting = [], []
        for window in best_fit([p[2] for p in pieces], size):
            held = [pieces[i] for i in window]
            if not last and sum(p[2] for p in held) < FULL * size:
                waiting += held
                continue
            offset = 0
            for piece in held:
                rows.append((*piece, sequence, offset))
                offset += piece[2]
            sequence += 1
        columns = list(zip(*rows)) or [[]] * 7
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          names=["id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])

    for whole in batches:
        for batch in slices(whole, 1, 2 << 20):
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = byte_ids(encoding, text.as_py() or "").tobytes() + ended
                total = len(ids) // 4
                for start in range(0, total, size):
                    piece = ids[4 * start:4 * (start + size)]
                    waiting.append((doc, start, len(piece) // 4, piece, total))
            yield packed(waiting, False)
    yield packed(waiting, True)


def packed_sequences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 1024,
                     end_id: int = 0, vocabulary_path: str | None = None) -> DataFrame:
    """Every document's tokens in windows of at most ``size``, one row per piece.

    A document is the tokens of its text and then ``end_id``; a null text is empty, so its document
    is that one token. Columns: id_col, ``start`` (the document's tokens before the piece),
    ``length``, ``token_ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` there. Pieces of a sequence follow each other without a gap. Repeated rows are packed
    each by itself. The vocabulary is a rank file of a byte-level tokenizer, by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names, which gives the same ids as
    ``byte_bpe_50k.json`` does in the ``tokenizers`` library. It is read once and sent to the tasks.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()
    return (docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
            .mapInArrow(partial(_pack, ranks=ranks, size=size, end_id=end_id), PIECES)
            .withColumnRenamed("id", id_col))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    pieces = packed_sequences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")

"""SentencePiece ids of texts and back, with one segmentation per distinct word.

White space is marked in front of the word that follows it. Where no piece of the vocabulary holds a
marker behind another letter, no merge reaches across two marked words, so each word has its ids
whatever stands around it. A task keeps a table of the words it has met, segments only new ones, and
joins the ids in the order of the text.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyport.llm.words import slices

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
#: Words of at most so many letters are remembered, and so many of them.
REMEMBERED, MOST_WORDS = 64, 1 << 18
#: Longer words, as scripts without spaces have them, are segmented in parts of about this many letters.
PART = 1 << 16


def model_file(path: str | None) -> bytes:
    """The vocabulary at ``path``, by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class WordTable(dict):
    """Marked words and their ids (unsigned 32-bit); one that is missing, as long ones are, is segmented."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self.model.id_to_piece(list(range(self.model.vocab_size())))
        #: Letters that stand side by side in a piece; between any others a word can be cut.
        self.joined = {pair for piece in pieces for pair in zip(piece, piece[1:])}
        if any(b == MARK != a for a, b in self.joined) or self.model.decode(self.model.encode(" a  b ")) != " a  b ":
            raise ValueError("the vocabulary joins words or drops white space, so words have no ids of their own")
        self.mark = array("I", [self.model.piece_to_id(MARK)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word == MARK:  # the library puts a marker in front of a text, but not of an empty one
            return self.mark
        ids, start = [], 1
        for cut in [*self.cuts(word), len(word)]:
            part = self.model.encode(word[start:cut])
            ids += part if start == 1 else part[1:]
            start = cut
        return array("I", ids).tobytes()

    def cuts(self, word: str) -> list[int]:
        """Places about ``PART`` letters apart where no piece reaches across, nor joins the marker that
        the library puts in front of the part after it."""
        found, at = [], PART
        while at < len(word):
            if (word[at - 1], word[at]) in self.joined or (MARK, word[at]) in self.joined or word[at] == MARK:
                at += 1
            else:
                found.append(at)
                at += PART
        return found

    def segment(self, marked: list[str]) -> list[bytes]:
        """The ids of texts that are empty or begin with a marker, and have markers for spaces."""
        words = [MARKED_WORD.findall(text) for text in marked]
        if len(self) > MOST_WORDS:
            self.clear()
        new = [word for word in set().union(*words).difference(self) if 1 < len(word) <= REMEMBERED]
        found = self.model.encode([word[1:] for word in new], num_threads=1)
        self.update(zip(new, [array("I", ids).tobytes() for ids in found]))
        return [b"".join(map(self.__getitem__, text)) for text in words]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts, without those of their begin and end."""
        return self.segment([MARK + text.replace(" ", MARK) if text else "" for text in texts])


@lru_cache(maxsize=2)
def word_table(model: bytes) -> WordTable:
    """The word table of a vocabulary, one for all tasks of a worker process."""
    return WordTable(model)


def _encode(batches, model: bytes):
    table = word_table(model)
    begin, end = (array("I", [i]).tobytes() for i in (table.model.bos_id(), table.model.eos_id()))
    for whole in batches:
        for batch in slices(whole, 1):
            ids = [begin + ids + end for ids in table.encode([text or "" for text in batch.column(1).to_pylist()])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["id", "token_ids"])


def _decode(batches, model: bytes):
    decode = word_table(model).model.decode
    for whole in batches:
        for batch in slices(whole, 1):
            texts = [decode(np.frombuffer(ids.as_buffer(), "<u4").tolist()) if ids.is_valid else None for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["id", "token_ids", "text"])


def encoded(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model_path: str | None = None) -> DataFrame:
    """(id_col, token_ids): every row's text as ids, the begin and end ids included.

    The ids are those the sentencepiece library gives for the whole text, as unsigned 32-bit integers
    (little-endian on all usual processors). A null text is empty and has the begin and end ids only. Repeated rows are encoded
    each by itself; other columns are not read.
    """
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string"))
            .mapInArrow(partial(_encode, model=model_file(model_path)), "id long, token_ids binary")
            .withColumnRenamed("id", id_col))


def decoded(tokens: DataFrame, id_col: str = "doc_id", ids_col: str = "token_ids", model_path: str | None = None) -> DataFrame:
    """(id_col, token_ids, text): the text of every row's ids; null ids have none."""
    return (tokens.select(F.col(id_col).cast("long").alias("id"), F.col(ids_col))
            .mapInArrow(partial(_decode, model=model_file(model_path)), "id long, token_ids binary, text string")
            .withColumnRenamed("id", id_col))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: its number of ids and digests of both."""
    texts = decoded(encoded(spark.read.parquet(f"{tables_dir}/documents.parquet")))
    return texts.select("doc_id", F.expr("cast(octet_length(token_ids) / 4 AS long)").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))

"""Languages of texts that may mix several, word by word.

Counts of letter triples, learned from labelled texts, score every word in every language. The
script of a word narrows the candidates first. A Viterbi pass over the words, with a penalty for
every switch, then labels spans, so that one borrowed word doesn't break a sentence apart.
"""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyport.llm.words import slices

#: Where scripts begin, in order; a range ends where the next one begins. "" holds no letters of interest.
SCRIPTS = [(0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
           (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
           (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"), (0x0E00, "Thai"),
           (0x0F00, "Tibetan"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1780, "Khmer"),
           (0x1800, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"),
           (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"), (0xAC00, "Hangul"), (0xD7B0, "other"),
           (0xF900, "Han"), (0xFB00, "other"), (0xFF66, "Kana"), (0xFFA0, "other"), (0x20000, "Han"), (0x32000, "other")]
NAMES = sorted({name for _, name in SCRIPTS})
BUCKETS = 1 << 14
#: A language uses a script if this share of its letters is written in it.
USES = 0.01
UNKNOWN = "und"
SPANS = "array<struct<start:int,end:int,lang:string>>"


@lru_cache(maxsize=1)
def characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every code point: whether it is a letter, its lower case, and its script's number."""
    every = [chr(c) for c in range(0x110000)]
    letter = np.fromiter(map(str.isalpha, every), bool, len(every))
    lower = np.fromiter((ord(x[0]) if len(x) == 1 else ord(c) for c, x in ((c, c.lower()) for c in every)), np.uint32, len(every))
    starts = np.array([start for start, _ in SCRIPTS])
    of_range = np.array([NAMES.index(name) for _, name in SCRIPTS], np.uint8)
    return letter, lower, of_range[np.searchsorted(starts, np.arange(len(every)), "right") - 1]


class Letters:
    """The words (runs of letters) of several texts: ``first`` and ``last`` letter, ``text``, and for
    every letter the bucket of the triple around it."""

    def __init__(self, texts: list[str]):
        letter, lower, script = characters()
        points = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le"), np.uint32)
        self.begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
        inside = letter[points]
        at = np.flatnonzero(inside)
        low = np.where(inside, lower[points], np.uint32(0))
        triple = (low[at - 1] * np.uint32(0x9E3779B1) + low[at]) * np.uint32(0x85EBCA77) + low[np.minimum(at + 1, len(low) - 1)]
        self.triples = ((triple ^ (triple >> np.uint32(15))) * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - 14)
        new = np.ones(len(at), bool)
        new[1:] = at[1:] != at[:-1] + 1
        self.words = np.flatnonzero(new)  # the first letter of each word, as a number of a letter
        self.start = at[self.words]
        self.end = at[np.append(self.words[1:], len(at)) - 1] + 1 if len(at) else at
        self.script = script[points[self.start]]
        self.letter_scripts = script[points[at]]
        self.first = np.searchsorted(self.start, self.begins)


def _counts(batches):
    totals: dict[str, np.ndarray] = {}
    for whole in batches:
        for batch in slices(whole, 0, 4 << 20):
            texts, languages = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), object)
            for language in set(languages.tolist()):
                found = Letters([t for t, own in zip(texts, languages) if own == language])
                total = totals.setdefault(language, np.zeros(BUCKETS + len(NAMES), np.int64))
                total[:BUCKETS] += np.bincount(found.triples, minlength=BUCKETS)
                total[BUCKETS:] += np.bincount(found.letter_scripts, minlength=len(NAMES))
    for language, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used), pa.array(total[used])],
                                         names=["lang", "feature", "n"])


class Model:
    """Log-probabilities (language, triple) and which languages each script leaves as candidates."""

    def __init__(self, labelled: DataFrame, text_col: str, lang_col: str):
        rows = (labelled.select(F.col(text_col).cast("string"), F.col(lang_col).cast("string")).dropna()
                .mapInArrow(_counts, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).collect())
        self.languages = sorted({row.lang for row in rows})
        counts = np.zeros((len(self.languages), BUCKETS + len(NAMES)))
        for row in rows:
            counts[self.languages.index(row.lang), row.feature] = row.n
        triples, scripts = counts[:, :BUCKETS] + 0.5, counts[:, BUCKETS:]
        self.scores = np.log(triples / triples.sum(axis=1, keepdims=True)).astype(np.float32)
        uses = scripts > USES * scripts.sum(axis=1, keepdims=True)
        self.candidates = (uses | ~uses.any(axis=0)).T  # a script that no language uses narrows nothing


def switching_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of every word, for texts whose words begin at ``first``, all texts side by side."""
    n, k = scores.shape
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = first[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    best = np.zeros((len(order), k), np.float32)
    came = np.zeros((n, k), np.uint8)
    stay = np.arange(k, dtype=np.uint8)
    for step, m in enumerate(active.tolist()):
        now, rows = best[:m], begins[:m] + step
        if step:
            top = now.argmax(axis=1)
            switched = now[np.arange(m), top][:, None] - penalty
            came[rows] = np.where(now >= switched, stay, top[:, None])
            np.maximum(now, switched, out=now)
        now += scores[rows]
    labels, state = np.zeros(n, np.uint8), best.argmax(axis=1).astype(np.uint8)
    for step in range(len(active) - 1, -1, -1):
        m = active[step]
        rows = begins[:m] + step
        labels[rows] = state[:m]
        if step:
            state[:m] = came[rows, state[:m]]
    return labels


def _label(batches, model: Model, penalty: float):
    languages = np.array(model.languages, object)
    for whole in batches:
        for batch in slices(whole, 1, 4 << 20):
            found = Letters([t or "" for t in batch.column(1).to_pylist()])
            counts = np.diff(found.first)
            texts = np.repeat(np.arange(len(counts)), counts)
            k = max(1, len(languages))
            if len(languages) and len(texts):
                scores = np.stack([np.add.reduceat(own[found.triples], found.words) for own in model.scores], axis=1)
                scores = np.where(model.candidates[found.script], scores, scores.min() - 1000)
                labels = switching_path(scores, found.first, penalty)
            else:
                labels, texts = np.zeros(0, np.uint8), texts[:0]
            tally = np.bincount(texts * k + labels, minlength=len(counts) * k).reshape(-1, k)
            total = tally.sum(axis=1)
            chosen = [languages[i] if n else UNKNOWN for i, n in zip(tally.argmax(axis=1), total)]
            new = np.ones(len(labels), bool)
            new[1:] = (labels[1:] != labels[:-1]) | (texts[1:] != texts[:-1])
            spans = np.flatnonzero(new)
            ends = np.append(spans[1:], len(labels))[:len(spans)] - 1
            shift = found.begins[texts[spans]]
            struct = pa.StructArray.from_arrays(
                [pa.array((found.start[spans] - shift).astype(np.int32)), pa.array((found.end[ends] - shift).astype(np.int32)),
                 pa.array(languages[labels[spans]] if len(spans) else [], pa.string())], names=["start", "end", "lang"])
            at = np.searchsorted(texts[spans], np.arange(len(counts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(chosen, pa.string()), pa.array(tally.max(axis=1) / np.maximum(total, 1)),
                 pa.ListArray.from_arrays(at, struct)], names=["id", "lang_pred", "score", "spans"])


def language_spans(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text",
                   penalty: float = 12.0) -> DataFrame:
    """(id_col, lang_pred, score, spans) for every row of ``docs``.

    ``spans`` are the stretches of one language (start, end in code points, end exclusive), in order;
    ``lang_pred`` is the language of most words and ``score`` the share of words it has. A null text
    or one without a letter is ``und`` with score 0 and no spans, as is every text if the model
    learned no language. ``penalty`` is what a switch costs in log-probability.
    """
    return (docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
            .mapInArrow(partial(_label, model=model, penalty=penalty), f"id long, lang_pred string, score double, spans {SPANS}")
            .withColumnRenamed("id", id_col))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the three quarters that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = Model(docs.where(~held_out), "text", "lang")
    return language_spans(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

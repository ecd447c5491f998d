"""Toxic texts by a chain of linear classifiers.

The categories are predicted in turn, and each model also sees the probabilities of the categories
before it. While it is trained, those are out-of-fold predictions: probabilities for documents that
the earlier model has not seen, as it will meet them later.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tallyport.llm.scratch import stored

#: Beginnings of words that may be features, in letters, and how many documents of the sample need one.
#: Shorter and longer words are features as wholes.
SHORTEST, LONGEST, LEAST = 4, 9, 5
#: Letters in a row that may be a feature, at any place, in scripts that put no spaces between words.
LETTERS_IN_A_ROW = 3
#: Those scripts (Thai, Lao, Burmese, Khmer, Japanese, Chinese), and pictographs.
UNSPACED = ("\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2600-\u27bf\u3005-\u3007\u3040-\u30fa\u30fc-\u30ff\u31f0-\u31ff"
            "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U0001f000-\U0001faff\U00020000-\U0003ffff")
#: Punctuation and spaces beyond ASCII.
MARKS = "".join(c for c in map(chr, range(128, 1 << 16)) if unicodedata.category(c)[0] in "PZ")
RUN = re.compile(f"[{re.escape(MARKS)}]+|([{UNSPACED}]+)")
#: Most different features that a task counts before it hands them on.
COUNTED = 1 << 19
#: A longer beginning must tell a category apart by this much more than the one a letter shorter.
GAIN = 0.1
#: Texts with at least this probability of the last category are toxic.
TOXIC = 0.5
#: ASCII letters in lower case and all bytes of other letters stay, the rest becomes a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def plain(text: str | None) -> bytes:
    """Words in lower case, each after a space; a run of an unspaced script is one word."""
    text = (text or "").lower()
    if not text.isascii():
        text = RUN.sub(lambda run: f" {run[1] or ''} ", text)
    return b" " + text.encode().translate(LETTERS) + b" "


def parts(text: str | None) -> set[bytes]:
    """What may be a feature of a text, as it stands in the plain text: beginnings of words after a space,
    short and long words between two, and letters in a row of unspaced scripts."""
    found = set()
    for word in set(plain(text).split()):
        letters = word.decode()
        if not word.isascii() and RUN.match(letters):
            found |= {letters[k:k + n].encode() for n in range(1, LETTERS_IN_A_ROW + 1) for k in range(len(letters) - n + 1)}
            continue
        if not SHORTEST <= len(letters) <= LONGEST:
            found.add(b" " + word + b" ")
        found |= {b" " + letters[:n].encode() for n in range(SHORTEST, min(len(letters), LONGEST) + 1)}
    return found


def _beginnings(batches, categories: int):
    """Documents with each possible feature, and how many of them are in each category."""
    counts: Counter = Counter()

    def table() -> pa.RecordBatch:
        sums: dict[bytes, np.ndarray] = {}
        for (beginning, own), n in counts.items():
            sums.setdefault(beginning, np.zeros(categories + 1, np.int64))[:] += n * np.array([1, *own])
        columns = np.stack(list(sums.values())).T
        return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.binary()), *[pa.array(c) for c in columns]],
                                          names=["beginning", "n", *[f"y{k}" for k in range(categories)]])

    for batch in batches:
        for row in batch.to_pylist():
            own = tuple(row[f"y{k}"] for k in range(categories))
            counts.update((part, own) for part in parts(row["text"]))
            if len(counts) > COUNTED:
                yield table()
                counts.clear()
    if counts:
        yield table()


class Finder:
    """Which features occur in a text, in one pass over it for all of them."""

    def __init__(self, features: list[bytes]):
        import ahocorasick

        self.size, self.machine = len(features), ahocorasick.Automaton()
        for number, feature in enumerate(features):
            self.machine.add_word(feature.decode("latin-1"), number)
        if features:
            self.machine.make_automaton()

    def rows(self, texts: pa.Array) -> np.ndarray:
        found = np.zeros((len(texts), self.size), bool)
        if self.size:
            for row, text in zip(found, texts):
                row[[number for _, number in self.machine.iter(plain(text.as_py()).decode("latin-1"))]] = True
        return found


def _occurrences(batches, finder: list[bytes], categories: int):
    finder = Finder(finder)
    for batch in batches:
        bits = np.packbits(finder.rows(batch.column("text")), axis=1)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([r.tobytes() for r in bits], pa.binary()),
                                          *[batch.column(f"y{k}") for k in range(categories)]],
                                         names=["id", "bits", *[f"y{k}" for k in range(categories)]])


def logistic(x: np.ndarray, y: np.ndarray, strength: float = 0.05, rounds: int = 25) -> np.ndarray:
    """Weights (the last is the constant) of a ridge-penalised logistic regression, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], strength)
    for _ in range(rounds):
        p = probability(x, weights)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, x.T @ (y - p) - ridge * weights)
        weights += step * min(1, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return weights


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


class ChainModel:
    """A classifier chain over ``categories``, columns of 0 or 1 in ``labels``.

    It is fitted on at most ``most_rows`` labelled documents, chosen by a hash of their ids; each is
    read whole. Rows with a null id or label are left out. Features are the beginnings of words, short
    words and letters in a row (see ``parts``) that tell a category apart best, ``features`` for each. Without labelled documents every probability is 0.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id",
                 text_col: str = "text", most_rows: int = 10_000, features: int = 64, folds: int = 3):
        self.categories = categories
        names = [f"y{k}" for k in range(len(categories))]
        chosen = (labels.select(F.col(id_col).alias("id"), *[F.col(c).cast("int").alias(n) for c, n in zip(categories, names)])
                  .dropna().dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(most_rows))
        sample = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
                        .join(F.broadcast(chosen), "id"))  # at most most_rows ids
        counted = sample.mapInArrow(partial(_beginnings, categories=len(categories)),
                                    "beginning binary, n long, " + ", ".join(f"{n} long" for n in names))
        totals = stored(counted.groupBy("beginning").agg(*[F.sum(c).alias(c) for c in ["n", *names]]).where(F.col("n") >= LEAST))
        self.features = self.telling(totals, sample, names, features)
        rows = sample.mapInArrow(partial(_occurrences, finder=self.features, categories=len(categories)),
                                 "id long, bits binary, " + ", ".join(f"{n} int" for n in names)).collect()
        rows.sort(key=lambda row: row.id)
        self.weights: list[np.ndarray] = []
        if not rows:
            return
        x = np.unpackbits(np.frombuffer(b"".join(r.bits for r in rows), np.uint8).reshape(len(rows), -1), axis=1)
        x = x[:, :len(self.features)].astype(float)
        fold = np.random.default_rng(3).permutation(len(rows)) % folds
        for name in names:
            y = np.array([r[name] for r in rows], float)
            unseen = np.zeros(len(rows))
            for k in range(folds):
                if (fold == k).any():
                    weights = logistic(x[fold != k], y[fold != k])
                    unseen[fold == k] = probability(np.hstack([x[fold == k], np.ones(((fold == k).sum(), 1))]), weights)
            self.weights.append(logistic(x, y))
            x = np.hstack([x, unseen[:, None]])

    @staticmethod
    def telling(totals: DataFrame, sample: DataFrame, names: list[str], most: int) -> list[bytes]:
        """Beginnings most unevenly spread over each category; of two that say the same, the shorter."""
        rates = sample.agg(*[F.avg(n).alias(n) for n in names]).first()
        found: set[bytes] = set()
        for name in names:
            rate = min(max(rates[name] or 0.0, 1e-6), 1 - 1e-6)
            excess = (F.col(name) - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
            shorter = totals.select(F.col("beginning").alias("parent"), (F.col(name) / F.col("n")).alias("parent_rate"))
            own = F.col(name) / F.col("n")
            parent = F.expr("cast(substring(cast(beginning AS string), 1, char_length(cast(beginning AS string)) - 1) AS binary)")
            best = (totals.join(shorter, parent == F.col("parent"), "left")
                    .where(F.col("parent").isNull() | (F.abs(own - rate) > F.abs(F.col("parent_rate") - rate) + GAIN))
                    .orderBy(F.desc(F.abs(excess)), "beginning").limit(most))
            found |= {bytes(row.beginning) for row in best.select("beginning").collect()}
        return sorted(found)

    def probabilities(self, found: np.ndarray) -> np.ndarray:
        """(text, category), each category seeing the ones before it."""
        x = found.astype(float)
        for weights in self.weights:
            x = np.hstack([x, probability(np.hstack([x, np.ones((len(x), 1))]), weights)[:, None]])
        return x[:, len(self.features):] if self.weights else np.zeros((len(x), len(self.categories)))


def category_scores(text: Column, model: ChainModel) -> Column:
    """Probabilities of the model's categories for a whole text, as an array; a null text counts as empty."""
    finder = None

    def score(texts: pa.Array) -> pa.Array:
        nonlocal finder
        finder = finder or Finder(model.features)
        scores = model.probabilities(finder.rows(texts))
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * scores.shape[1], scores.ravel())

    return F.arrow_udf(score, ArrayType(DoubleType()))(text)


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> ChainModel:
    """The chain quality, toxic, fitted on the labelled ones of ``docs``."""
    return ChainModel(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), ["quality", "toxic"])


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's category probabilities and whether it counts as toxic (0.5 or more)."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scores = docs.select("doc_id", category_scores(F.col("text"), toxicity_model(spark, docs, tables_dir)).alias("p"))
    return scores.select("doc_id", F.col("p")[0].alias("p_quality"), F.col("p")[1].alias("p_toxic"),
                         (F.col("p")[1] >= TOXIC).alias("toxic"))


def without_toxic(docs: DataFrame, model: ChainModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose last category is likely; all columns stay."""
    return docs.where(F.element_at(category_scores(F.col(text_col), model), -1) < TOXIC)

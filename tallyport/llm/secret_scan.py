"""Credentials in texts, judged by how widely each one is copied.

A value that many owners share is an example from a manual or a licence; one that a single owner
holds looks live. Values are hashed as soon as they are found, so no secret reaches a stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallyport.llm.row_keys import free_name
from tallyport.llm.scratch import stored

#: A break between the lines of a key, also one written out as in a string literal.
BREAK = r"(?:\s|\\[nr])"
LAST_LINE = "-----END [A-Z ]*PRIVATE KEY-----"
#: What follows a private key's first line: all up to its last line or, where that is missing, its
#: headers and base64 text, of which only the end may be shorter than 16 letters.
KEY = (rf"(?:(?!-----)[\s\S])*+(?={LAST_LINE})"
       rf"|(?:{BREAK}*+(?:Proc-Type|DEK-Info): \S*+)*+(?:{BREAK}*+[A-Za-z0-9+/]{{16,}}+)++"
       rf"(?:={{1,2}}+|{BREAK}++[A-Za-z0-9+/]++(?:={{1,2}}+|(?=[\"'\\\r\n]|\s*+\z)))?")
#: Kind, pattern, the pattern's group that holds the value, and the value's least length. The first
#: three are the base kinds.
KINDS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("pem", f"-----BEGIN [A-Z ]*PRIVATE KEY-----({KEY})(?:{LAST_LINE})?", 1, 1),
]
BASE = 3
REDACTED = "[REDACTED]"


def spans_of(text: Column, number: int) -> Column:
    """All matches of one kind as (start, kind number, end, hash, varied), in code points.

    The text between matches and the matches themselves add up to the positions. A key has one hash
    however its lines are broken.
    """
    _, pattern, group, least = KINDS[number]
    regex = F.lit(pattern)
    between = F.split(text, pattern, -1)
    parts = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, regex, F.lit(group)).alias("value"))
    none = F.array().cast("array<struct<start:long,kind:int,end:long,hash:string,varied:boolean>>")

    def add(found: Column, part: Column) -> Column:
        start = found["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        value = part["value"]
        span = F.struct(start.cast("long").alias("start"), F.lit(number).alias("kind"), end.cast("long").alias("end"),
                        F.sha2(F.regexp_replace(value, BREAK, ""), 256).alias("hash"),
                        (F.size(F.array_distinct(F.split(value, ""))) >= 6).alias("varied"))
        fits = F.coalesce(F.length(value) >= least, F.lit(False))
        return F.struct(end.cast("long").alias("at"),
                        F.when(fits, F.concat(found["spans"], F.array(span))).otherwise(found["spans"]).alias("spans"))

    seen = F.aggregate(parts, F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), add, lambda x: x["spans"])
    return F.when(text.rlike(pattern), seen).otherwise(none)


def scanned(docs: DataFrame, id_col: str, owner_col: str, repository_col: str, text_col: str) -> DataFrame:
    """(id, text_key, owner, repository, spans) for every row; spans by start, then kind."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.concat(*[spans_of(text, number) for number in range(len(KINDS))])
    return stored(docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"),
                              F.col(owner_col).alias("owner"), F.col(repository_col).alias("repository"),
                              F.array_sort(found).alias("spans")))


def ownership(found: DataFrame, common_owners: int) -> DataFrame:
    """(hash, n_repositories, n_owners, live) per distinct value over the whole corpus.

    Rows of one value and owner are counted before values are, so a value that a third of the
    corpus holds spreads over as many tasks as it has owners.
    """
    uses = found.select("owner", "repository", F.explode("spans").alias("s")).select(
        "owner", "repository", "s.hash", "s.varied").distinct()
    owned = uses.groupBy("hash", "varied", "owner").agg(F.count("*").alias("n"))
    return owned.groupBy("hash", "varied").agg(F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners")) \
        .withColumn("live", F.col("varied") & (F.col("n_owners") < common_owners))


def live_spans(found: DataFrame, common_owners: int) -> DataFrame:
    """(id, text_key, live): the spans of a document whose value looks live, by start."""
    uses = found.select("id", "text_key", F.explode("spans").alias("s")).select("id", "text_key", "s", "s.hash")
    live = ownership(found, common_owners).where("live").select("hash")
    return (uses.join(live, "hash").groupBy("id", "text_key")
            .agg(F.array_sort(F.collect_set(F.struct("s.start", "s.end"))).alias("live")))


def secrets(docs: DataFrame, id_col: str = "doc_id", owner_col: str = "source", repository_col: str = "doc_id",
            text_col: str = "text", common_owners: int = 3) -> DataFrame:
    """Every document's secrets: counts per base kind, ``base`` and ``spans`` (kind:start:end by start,
    comma-joined, code points, end exclusive), ``n_live`` and ``n_copied``.

    Matches of one kind are leftmost and do not overlap; those of another kind may. A value is
    copied if at least ``common_owners`` owners hold it or it has fewer than six different
    characters, else live. A null text is empty and has no secrets. Every row of ``docs`` gives one
    row; rows that repeat an id and a text share their counts.
    """
    found = scanned(docs, id_col, owner_col, repository_col, text_col)
    names = F.array(*[F.lit(kind[0]) for kind in KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda number: F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long")
    live = live_spans(found, common_owners)
    return found.join(live, ["id", "text_key"], "left").select(
        F.col("id").alias(id_col), *[count(k).alias(f"n_{KINDS[k][0]}") for k in range(BASE)],
        listed(F.filter("spans", lambda s: s["kind"] < BASE)).alias("base"), listed(F.col("spans")).alias("spans"),
        F.coalesce(F.size("live"), F.lit(0)).cast("long").alias("n_live"),
        (F.size("spans") - F.coalesce(F.size("live"), F.lit(0))).cast("long").alias("n_copied"))


def without_live_secrets(docs: DataFrame, id_col: str = "doc_id", owner_col: str = "source",
                         repository_col: str = "doc_id", text_col: str = "text", common_owners: int = 3) -> DataFrame:
    """``docs`` with every live-looking secret replaced by a marker; all rows and columns stay."""
    found = scanned(docs, id_col, owner_col, repository_col, text_col)
    row, key, spans = [free_name(docs, name) for name in ("row_id", "text_key", "live")]
    live = live_spans(found, common_owners).select(F.col("id").alias(row), F.col("text_key").alias(key), F.col("live").alias(spans))
    text = F.col(text_col)

    def cut(done: Column, span: Column) -> Column:
        between = F.substring(text, (done["at"] + 1).cast("int"), F.greatest(span["start"] - done["at"], F.lit(0)).cast("int"))
        marker = F.when(span["end"] > done["at"], F.lit(REDACTED)).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.concat(done["out"], between, marker).alias("out"))

    kept = F.aggregate(spans, F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")), cut,
                       lambda x: F.concat(x["out"], F.substring(text, (x["at"] + 1).cast("int"), F.length(text))))
    joined = docs.join(live, F.col(id_col).eqNullSafe(F.col(row)) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col(key)), "left")
    return joined.select(*[F.when(F.col(spans).isNull(), text).otherwise(kept).alias(c) if c == text_col else F.col(f"`{c}`")
                           for c in docs.columns])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, with a digest of the base spans."""
    found = secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans",
                        "n_live", "n_copied")

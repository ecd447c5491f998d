"""Listings of export trees.

A listing is a DataFrame with one row per stored entry::

    path string, name string, size bigint, modification_time timestamp, is_dir boolean,
    content string   -- text of manifest.json files, NULL for other files

``list_export_tree`` builds one from storage with Spark's file sources: the ``binaryFile``
source lists every file of the tree in parallel (its content column is pruned, so no data file
is opened) and a whole-text read fetches the manifests. A missing root gives an empty listing;
any other listing error propagates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tallyport.functions import paths as P
from tallyport.sources import storage

LISTING_SCHEMA = ("path string, name string, size bigint, modification_time timestamp, "
                  "is_dir boolean, content string")


def empty_listing(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LISTING_SCHEMA)


def _missing(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "does not exist" in text


def list_export_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` with manifest texts attached (empty when ``root`` does not exist).

    Files whose names start with ``_`` or ``.`` are hidden from Spark's file sources; run markers
    are read with ``read_marker`` instead.
    """
    try:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
                 .select("path", F.col("length").alias("size"),
                         F.col("modificationTime").alias("modification_time")))
        files.schema  # resolves the file index now, so a missing root is reported here
    except AnalysisException as err:
        if _missing(err):
            return empty_listing(spark)
        raise
    manifests = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "manifest.json")
                 .option("wholetext", "true").text(root)
                 .select(P.stored_path().alias("_mpath"), F.col("value").alias("content")))
    listed = files.join(manifests, files["path"] == manifests["_mpath"], "left")
    file_rows = listed.select("path", F.regexp_extract("path", "([^/]+)$", 1).alias("name"), "size",
                              "modification_time", F.lit(False).alias("is_dir"), "content")
    return file_rows.unionByName(folder_rows(files.select("path"), root))


def folder_rows(files: DataFrame, root: str) -> DataFrame:
    """One row per folder below ``root`` that holds a file, derived from the files' parent paths.

    Object stores have no real folders and Spark lists files only; these rows give a storage
    listing the same shape as a listing that names folders (paths ending in ``/``).
    """
    parts = F.split(F.col("path"), "/")
    prefixes = F.transform(F.sequence(F.lit(1), F.size(parts) - 1),
                           lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")))
    # Depth counts named segments only, so "/r", "file:/r" and "file:///r" are the same root.
    depth = len([seg for seg in root.split("/") if seg and not seg.endswith(":")])
    named = F.filter(F.split(F.col("path"), "/"), lambda seg: (seg != "") & ~seg.endswith(":"))
    folders = (files.select(F.explode(prefixes).alias("path"))
               .where(F.size(named) > depth)
               .distinct())
    return folders.select("path", F.regexp_extract("path", "([^/]+)/$", 1).alias("name"),
                          F.lit(0).cast("bigint").alias("size"), F.lit(None).cast("timestamp").alias("modification_time"),
                          F.lit(True).alias("is_dir"), F.lit(None).cast("string").alias("content"))


def read_marker(path: str) -> str | None:
    """Text of a run marker file, or None when it does not exist."""
    text = storage.read_text(path)
    return text if text is None else text.rstrip("\n")

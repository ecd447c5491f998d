"""Order-independent fingerprints of row multisets, for read-back audits.

Two multisets of rows are compared per key by (row count, sum of a 64-bit row hash, sum of a
second, independently seeded row hash). Each part is an ordinary aggregate with a partial
(map-side) phase, so comparing a month of billing rows with its written files shuffles one small
row per task and key instead of every row. Maps are hashed as their entries sorted by key, so map
order never matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

SEEDS = (42, 4242)

# Nested values are hashed as JSON written with full timestamp precision and explicit NULL fields.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "false"}


def _canonical(c: Column, dtype: DataType) -> Column:
    """A hashable, order-independent form of a value: maps become key-sorted entry arrays."""
    if isinstance(dtype, MapType):
        return F.array_sort(F.map_entries(c))
    if isinstance(dtype, StructType) and any(isinstance(f.dataType, (MapType, StructType, ArrayType))
                                             for f in dtype.fields):
        return F.struct(*[_canonical(c[f.name], f.dataType).alias(f.name) for f in dtype.fields])
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, (MapType, StructType)):
        return F.transform(c, lambda x: _canonical(x, dtype.elementType))
    return c


def _hash_parts(c: Column, dtype: DataType) -> list[Column]:
    """What is hashed for one column: its value and whether it is NULL.

    ``xxhash64`` skips NULL inputs, which would make ``(NULL, 5)`` and ``(5, NULL)`` or a NULL and
    an empty map hash alike; the NULL flag keeps them apart. Nested values are hashed as the JSON
    of their canonical form, which also keeps empty and NULL apart inside them.
    """
    if isinstance(dtype, (MapType, StructType, ArrayType)):
        value = F.to_json(_canonical(c, dtype) if not isinstance(dtype, MapType) else
                          F.struct(_canonical(c, dtype).alias("entries")), JSON_OPTIONS)
    else:
        value = c
    return [value, c.isNull()]


def row_hash(df: DataFrame, columns: list[str], seed: int) -> Column:
    """A 64-bit hash of the listed columns of a row (NULLs included), as a decimal for summing."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    parts = [part for c in columns for part in _hash_parts(F.col(c), fields[c])]
    return F.xxhash64(F.lit(seed), *parts).cast("decimal(38,0)")


def fingerprint(df: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """Per ``key``: rows, and two hash sums over ``columns`` (default: every column but ``key``)."""
    cols = columns or [c for c in df.columns if c != key]
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(row_hash(df, cols, SEEDS[0])).alias("h1"),
                 F.sum(row_hash(df, cols, SEEDS[1])).alias("h2")))


def same_multisets(left: DataFrame, right: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key present on either side: left rows, right rows, and whether the multisets agree."""
    a = fingerprint(left, key, columns).select(key, F.col("rows").alias("left_rows"),
                                               F.col("h1").alias("a1"), F.col("h2").alias("a2"))
    b = fingerprint(right, key, columns).select(key, F.col("rows").alias("right_rows"),
                                                F.col("h1").alias("b1"), F.col("h2").alias("b2"))
    joined = a.join(b, key, "full_outer")
    same = ((F.coalesce("left_rows", F.lit(0)) == F.coalesce("right_rows", F.lit(0)))
            & F.col("a1").eqNullSafe(F.col("b1")) & F.col("a2").eqNullSafe(F.col("b2")))
    return joined.select(key, F.coalesce("left_rows", F.lit(0)).alias("left_rows"),
                         F.coalesce("right_rows", F.lit(0)).alias("right_rows"), same.alias("same"))

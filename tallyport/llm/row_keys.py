"""Keys that tell rows apart where their ids do not, in columns that clash with no other."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tallyport.llm.scratch import stored


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it in upper or lower case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_row_key(docs: DataFrame, name: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a long column ``name``: the id if a single row has it, else a hash of id and text.

    Rows that share an id but not a text, and rows without an id, so get keys of their own; only rows that
    repeat both share one. The ids that need this are stored, so that Spark knows their size before it joins.
    """
    shared = free_name(docs, "shared_id")
    unclear = stored(docs.groupBy(F.col(id_col).alias(shared)).agg(F.count("*").alias("n"))
                     .where(f"n > 1 OR {shared} IS NULL").select(shared, F.lit(True).alias(free_name(docs, "is_shared"))))
    hashed = F.shiftrightunsigned(F.xxhash64(id_col, text_col), 1)
    return (docs.join(unclear, F.col(id_col).eqNullSafe(F.col(shared)), "left")
            .select(*[F.col(f"`{column}`") for column in docs.columns],
                    F.when(F.col(unclear.columns[1]).isNull(), F.col(id_col).cast("long")).otherwise(hashed).alias(name)))

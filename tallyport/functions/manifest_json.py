"""The monthly manifest document: building it and reading it back.

A manifest describes one published month::

    {"assemblyId": "<uuid>", "billing_period": "YYYY-MM", "table": "<name>",
     "run_ts": "YYYY-MM-DDTHH:MM:SSZ", "lookback_days": 3,
     "date_range": {"from": "YYYY-MM-DD", "to": "YYYY-MM-DD"}, "row_count": 123,
     "dataFiles": [{"month": "YYYY-MM", "paths": ["..."], "row_count": 123}]}

A tombstone is the same document with ``row_count`` 0, both dates on the first of the month and
an empty ``dataFiles``: the month was published before and has no rows now.

Documents are parsed with ``try_parse_json`` into a VARIANT so that the JSON *type* of each
required field can be checked exactly (a number where a string belongs makes the manifest
unreadable for consumers, and so does cut-off text).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATA_FILES_TYPE = "array<struct<month:string,paths:array<string>,row_count:bigint>>"


def data_file_entry(billing_period: Column, paths: Column, row_count: Column) -> Column:
    return F.struct(billing_period.alias("month"), paths.alias("paths"), row_count.alias("row_count"))


def manifest_document(assembly_id: Column, billing_period: Column, table: Column, run_ts: Column,
                      lookback_days: Column, date_from: Column, date_to: Column, row_count: Column,
                      paths: Column, data_files: Column | None = None) -> Column:
    """The manifest JSON text of a month; ``paths`` empty makes ``dataFiles`` empty (a tombstone).

    ``data_files`` replaces the single ``(month, paths, row_count)`` entry when a month is made of
    several separately written parts (one per streaming micro-batch).
    """
    if data_files is None:
        data_files = F.when(F.size(paths) > 0, F.array(data_file_entry(billing_period, paths, row_count))
                            ).otherwise(F.array().cast(DATA_FILES_TYPE))
    doc = F.struct(
        assembly_id.alias("assemblyId"),
        billing_period.alias("billing_period"),
        table.alias("table"),
        run_ts.alias("run_ts"),
        lookback_days.alias("lookback_days"),
        F.struct(date_from.alias("from"), date_to.alias("to")).alias("date_range"),
        row_count.alias("row_count"),
        data_files.alias("dataFiles"),
    )
    return F.to_json(doc)


def _field_type(doc: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(doc, f"$.{field}", "variant"))


def parsed_manifest(content: str | Column) -> dict[str, Column]:
    """Typed fields of manifest text; ``readable`` is false for text consumers cannot use.

    Readable means: a JSON object with a string ``assemblyId``, a string ``billing_period`` and an
    integer ``row_count``. Other fields are NULL when missing or of another shape.
    """
    c = F.col(content) if isinstance(content, str) else content
    doc = F.try_parse_json(c)
    readable = (doc.isNotNull()
                & F.schema_of_variant(doc).startswith("OBJECT")
                & (F.coalesce(_field_type(doc, "assemblyId"), F.lit("")) == "STRING")
                & (F.coalesce(_field_type(doc, "billing_period"), F.lit("")) == "STRING")
                & (F.coalesce(_field_type(doc, "row_count"), F.lit("")) == "BIGINT"))
    data_files = F.try_variant_get(doc, "$.dataFiles", DATA_FILES_TYPE)
    paths = F.flatten(F.transform(data_files, lambda x: F.coalesce(x["paths"], F.array().cast("array<string>"))))
    row_count = F.try_variant_get(doc, "$.row_count", "bigint")
    files_empty = F.coalesce(F.size(data_files), F.lit(0)) == 0
    return {
        "readable": F.coalesce(readable, F.lit(False)),
        "assembly_id": F.try_variant_get(doc, "$.assemblyId", "string"),
        "billing_period": F.try_variant_get(doc, "$.billing_period", "string"),
        "run_ts": F.try_variant_get(doc, "$.run_ts", "string"),
        "row_count": row_count,
        "date_from": F.try_variant_get(doc, "$.date_range.from", "string"),
        "date_to": F.try_variant_get(doc, "$.date_range.to", "string"),
        "paths": F.coalesce(paths, F.array().cast("array<string>")),
        "file_count": F.coalesce(F.size(paths), F.lit(0)).cast("int"),
        "is_tombstone": (row_count == 0) & files_empty,
    }

"""Fields of export-tree paths.

An export tree is laid out as::

    <root>/org=<org>/cloud=<cloud>/source=system_tables/_SUCCESS
    <root>/org=<org>/cloud=<cloud>/source=system_tables/table=<t>/year=YYYY/month=MM/<file>
    <root>/org=<org>/cloud=<cloud>/source=system_tables/table=<t>/<file>

A listing has one row per entry with its full ``path``; folders end in ``/``. All fields are
taken from the path with Java regular expressions, so a listing of millions of files is parsed
inside whole-stage code generation with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEG = "([^/]+)"
RAW = "([^/]*)"

YEAR_PATTERN = "^[0-9]{4}$"
MONTH_PATTERN = "^(0?[1-9]|1[0-2])$"


def root_pattern(root: str | None) -> str:
    """Regex for the tree root: the literal root, or any prefix when no root is given."""
    if root is None:
        return "^.*?"
    return "^\\Q" + root.rstrip("/") + "\\E"


def tenant_pattern(root: str | None) -> str:
    """``<root>/org=<org>/cloud=<cloud>/source=system_tables/`` with org and cloud as groups 1, 2."""
    return f"{root_pattern(root)}/org={SEG}/cloud={SEG}/source=system_tables/"


def month_file_pattern(root: str | None) -> str:
    """A file directly in a month folder: groups org, cloud, table, year, month, file name."""
    return f"{tenant_pattern(root)}table={SEG}/year={RAW}/month={RAW}/{SEG}$"


def month_folder_pattern(root: str | None, table: str | None = None) -> str:
    """A month folder as a path prefix: groups org, cloud, table, year, month."""
    table_re = SEG if table is None else "(\\Q" + table + "\\E)"
    return f"{tenant_pattern(root)}table={table_re}/year={RAW}/month={RAW}/"


def table_folder_pattern(root: str | None) -> str:
    """A table folder as a path prefix: groups org, cloud, table."""
    return f"{tenant_pattern(root)}table={SEG}/"


def marker_pattern(root: str | None) -> str:
    """The run marker directly in a tenant folder: groups org, cloud."""
    return f"{tenant_pattern(root)}_SUCCESS$"


def extract(path: str | Column, pattern: str, group: int) -> Column:
    """One regex group of ``path``; the empty string when the path does not match."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, pattern, group)


def valid_year(c: Column) -> Column:
    return c.rlike(YEAR_PATTERN)


def valid_month(c: Column) -> Column:
    return c.rlike(MONTH_PATTERN)


def two_digit_month(c: Column) -> Column:
    """``3`` or ``03`` -> ``03`` (only used on values that passed ``valid_month``)."""
    return F.lpad(F.regexp_replace(c, "^0", ""), 2, "0")


def folder_month_start(year: Column, month: Column) -> Column:
    """First day of a validly named month folder as a date; NULL for malformed names."""
    ok = valid_year(year) & valid_month(month)
    return F.when(ok, F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))


def last_segment(path: str | Column) -> Column:
    """Last path segment, without the trailing ``/`` of a folder."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, "([^/]+)/?$", 1)


def stored_path() -> Column:
    """The path of the file a row was read from, as it is on storage (Spark's metadata column escapes it)."""
    return F.url_decode(F.regexp_replace("_metadata.file_path", r"\+", "%2B"))

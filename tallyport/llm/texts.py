"""Texts compressed one by one, for shuffles that have to carry them.

A text of a few thousand letters shrinks to about 0.4 of its size, shuffled rows only to 0.7.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType


@F.arrow_udf(BinaryType())
def squeezed(text: pa.Array) -> pa.Array:
    """A text in compressed form; null stays null."""
    import zstandard

    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([pack(t.as_buffer()) if t.is_valid else None for t in text], pa.binary())


def restore(packed: pa.Array) -> pa.Array:
    """The texts of squeezed ones."""
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    return pa.array([unpack(p.as_buffer()) if p.is_valid else None for p in packed], pa.binary()).cast(pa.string())

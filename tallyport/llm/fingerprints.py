"""Document fingerprints by locally consistent parsing.

A text's bytes are cut into short phrases, the phrases' names into phrases again, and so on. Where a
phrase ends depends only on a few symbols around (deterministic coin tossing), so equal passages are
cut alike inside wherever they stand, and an edit changes the names near it alone. The fingerprint
is a small sketch of the set of names.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tallyport.llm.words import mix, powers, text_bytes

#: Levels of phrases whose names count; a phrase of the first has about 12 bytes, and each level about
#: triples that. Hash values kept in a sketch, and hexadecimal digits of each.
LEVELS, SLOTS, DIGITS = (2, 3, 4), 64, 4
SLICE = 1 << 18


def coin_table(size: int) -> np.ndarray:
    """For neighbours left and x below ``size``: twice the lowest bit they differ in, plus x's bit there."""
    left, x = np.meshgrid(np.arange(size), np.arange(size), indexing="ij")
    differ = left ^ x
    bit = np.bitwise_count((differ & -differ) - 1) * (differ > 0)
    return (2 * bit + (x >> bit & 1)).astype(np.uint8)


COINS = coin_table(128)


def named(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One name for each phrase, from the names in it; phrases begin at ``starts``."""
    power, inverse = powers(len(names))
    sums = np.zeros(len(names) + 1, np.uint64)
    np.cumsum(names * power, out=sums[1:])
    return mix((sums[np.append(starts[1:], len(names))] - sums[starts]) * inverse[starts])


def phrases(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level of parsing: names of the phrases, and where each text's begin; no text is empty.

    Repeats of a symbol become one symbol first. Then each keeps the position and value of the
    lowest bit in which it differs from its left neighbour; after four rounds six values are left,
    neighbours still differ, and a phrase begins at every local maximum.
    """
    new = np.ones(len(names), bool)
    new[1:] = names[1:] != names[:-1]
    new[first[:-1]] = True
    starts = np.flatnonzero(new)
    if len(starts) < len(names):
        single = np.diff(np.append(starts, len(names))) == 1
        names, first = np.where(single, names[starts], named(names, starts)), np.searchsorted(starts, first)
    head = first[:-1]
    differ = names[1:] ^ names[:-1]
    bit = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1))
    coin = np.zeros(len(names), np.uint8)
    coin[1:] = (2 * bit + (names[1:] >> bit.astype(np.uint64) & np.uint64(1)).astype(np.uint8)) & 127
    coin[head] = names[head] & np.uint64(1)
    for _ in range(3):
        tossed = np.empty_like(coin)
        tossed[1:] = COINS[coin[:-1], coin[1:]]
        tossed[head] = coin[head] & 1
        coin = tossed
    peak = np.zeros(len(names), bool)
    peak[1:-1] = (coin[1:-1] > coin[:-2]) & (coin[1:-1] > coin[2:])
    peak[head] = True
    starts = np.flatnonzero(peak)
    return named(names, starts), np.searchsorted(starts, first)


def sketches(texts: pa.Array) -> list[str]:
    """Fingerprints of several texts; null and empty ones have the fingerprint of nothing."""
    raw, first = text_bytes(texts)
    full = np.flatnonzero(np.diff(first))
    result = np.full((len(texts), SLOTS), 0xFFFF, ">u2")
    if len(full):
        draw = np.random.default_rng(11)
        shifts, factors = draw.integers(0, 1 << 32, SLOTS, np.uint32), draw.integers(0, 1 << 31, SLOTS, np.uint32) * np.uint32(2) + np.uint32(1)
        names, first = mix(raw.astype(np.uint64) + np.uint64(1)), np.append(first[full], len(raw))
        least = np.full((len(full), SLOTS), 0xFFFFFFFF, np.uint32)
        for level in range(1, max(LEVELS) + 1):
            names, first = phrases(names, first)
            if level in LEVELS:
                short = (names >> np.uint64(32)).astype(np.uint32)
                for k in range(SLOTS):
                    least[:, k] = np.minimum(least[:, k], np.minimum.reduceat((short ^ shifts[k]) * factors[k], first[:-1]))
        result[full] = mix(least.astype(np.uint64)) & np.uint64(0xFFFF)
    digits = result.tobytes().hex()
    size = SLOTS * DIGITS
    return [digits[k * size:(k + 1) * size] for k in range(len(texts))]


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Fingerprint of a whole text, 256 hexadecimal digits. Equal texts have equal fingerprints; a null
    text has that of an empty one."""
    import pyarrow.compute as pc

    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(text), 0)).astype(np.int64)) // SLICE
    cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(text)]
    return pa.array([f for a, b in zip(cuts, cuts[1:]) if b > a for f in sketches(text.slice(a, b - a))], pa.string())


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Estimated share of phrases that two fingerprinted texts have in common, 0 to 1."""
    slots = [np.frombuffer(bytes.fromhex("".join(x.to_pylist())), ">u2").reshape(-1, SLOTS) for x in (a, b)]
    return pa.array((slots[0] == slots[1]).mean(axis=1) if len(a) else [], pa.float64())

"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into the phrases of a growing dictionary, each the shortest
piece not seen before. Texts that compress well together share many phrases, so
the minimum hashes of their phrase sets agree in many places.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.llm.arrays import GOLDEN, mix

#: Minimum hashes in a fingerprint; each is written as two hexadecimal digits.
HASHES = 128
FACTORS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64) * GOLDEN) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


#: Step between the numbers of two phrases, above every code point, so that phrase plus character is one key.
STEP = 0x110000
#: Odd base of the polynomial that phrases are hashed with, and its inverse modulo 2**64.
BASE = int(GOLDEN)
INVERSE = pow(BASE, -1, 1 << 64)


def _parse(codes: memoryview, first: int, phrase: int, known: dict[int, int]) -> tuple[int, np.ndarray]:
    """Parses ``codes`` into phrases, the first of which is already open as ``phrase``.

    ``known`` maps a phrase and its next character to the longer phrase, and
    grows. A phrase's number tells where it first ended, counted from
    ``first``. Returns the phrase open at the end, and where each new one ended.
    """
    find, before = known.get, len(known)
    for at, code in enumerate(codes, first + 1):
        key = phrase + code
        if not (phrase := find(key, 0)):
            known[key] = at * STEP
    added = itertools.islice(known.values(), before, None)
    return phrase, np.fromiter(added, dtype=np.int64, count=len(known) - before) // STEP


def _least(codes: memoryview, start: int, ends: np.ndarray) -> np.ndarray:
    """The minimum hashes of the phrases that follow one another from ``start``, each up to its end."""
    least = np.full(HASHES, np.iinfo(np.uint32).max, dtype=np.uint32)
    if not len(ends):
        return least
    stops = ends - start
    starts = np.concatenate([[0], stops[:-1]])
    powers = np.full((2, stops[-1] + 1), [[BASE], [INVERSE]], dtype=np.uint64)
    powers[:, 0] = 1
    np.cumprod(powers, axis=1, out=powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((np.asarray(codes[start : ends[-1]]) + np.uint64(1)) * powers[0, :-1])])
    hashes = (mix((sums[stops] - sums[starts]) * powers[1, starts]) >> np.uint64(32)).astype(np.uint32)
    # A bounded number of phrases at a time.
    for k in range(0, len(hashes), 1024):
        least = np.minimum(least, (hashes[k : k + 1024, None] * FACTORS).min(axis=0))
    return least


def _common_start(one: str, other: str) -> int:
    """The length of the longest common beginning."""
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if one[low:middle] == other[low:middle] else (low, middle - 1)
    return low


def signatures(one: str | None, other: str | None) -> tuple[str, str]:
    """The fingerprints of two whole texts, whose common beginning is parsed once. A null text is empty."""
    one, other = one or "", other or ""
    done = _common_start(one, other)
    codes = _codes(one)
    shared: dict[int, int] = {}
    phrase, ends = _parse(codes[:done], 0, 0, shared)
    start, least = int(ends[-1]) if len(ends) else 0, _least(codes, 0, ends)

    def signed(codes: memoryview, known: dict[int, int]) -> str:
        _, ends = _parse(codes[done:], done, phrase, known)
        both = np.minimum(least, _least(codes, start, ends))
        return (mix(both.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8).tobytes().hex()

    first = signed(codes, shared if one == other else shared.copy())
    return first, first if one == other else signed(_codes(other), shared)


def _codes(text: str) -> memoryview:
    return memoryview(text.encode("utf-32-le", "surrogatepass")).cast("I")


def fingerprints(text: Column, other: Column) -> Column:
    """The fingerprints of two texts as a struct (one, other). Equal texts have equal fingerprints.

    Cheaper than two single ones if the texts begin alike, as versions do.
    """

    @F.pandas_udf("one string, other string")
    def signed(texts: pd.Series, others: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([signatures(a, b) for a, b in zip(texts, others)], columns=["one", "other"], dtype=object)

    return signed.asNondeterministic()(text, other)


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text, a string."""
    return fingerprints(text, text)["one"]


def likeness(one: Column, other: Column) -> Column:
    """The share of phrases, from 0 to 1, that two fingerprints suggest their texts have in common."""

    @F.pandas_udf("double")
    def compared(left: pd.Series, right: pd.Series) -> pd.Series:
        same = [np.mean(np.frombuffer(bytes.fromhex(a), np.uint8) == np.frombuffer(bytes.fromhex(b), np.uint8)) if a and b else np.nan
                for a, b in zip(left, right)]
        # One hash in 256 agrees by chance.
        return pd.Series(np.clip((np.array(same, dtype=float) - 1 / 256) / (1 - 1 / 256), 0, 1))

    return compared(one, other)

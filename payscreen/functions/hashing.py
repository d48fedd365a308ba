"""Seeded, repeatable pseudo-random draws keyed by transaction id.

A draw is the first 8 hex digits of ``md5("<seed>:<salt>:<id>")`` read as an
unsigned 32-bit number.  It depends only on the id, the seed and the salt, so
it survives retries, repartitioning and reruns, and copies of a transaction
always agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(id_col: Column, seed: int, salt: str) -> Column:
    """Unsigned 32-bit draw in [0, 2**32); NULL for a NULL id."""
    text = F.concat(F.lit(f"{seed}:{salt}:"), id_col)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def sampled(id_col: Column, rate: float, seed: int, salt: str) -> Column:
    """True for a fraction ``rate`` of ids, decided by the draw."""
    cutoff = int(round(rate * 10_000))
    return F.coalesce(F.pmod(draw(id_col, seed, salt), F.lit(10_000)) < F.lit(cutoff), F.lit(False))


def banded_score(id_col: Column, band: tuple[int, int], seed: int, salt: str) -> Column:
    """A score with two decimals, uniform over the hundredths of ``band``."""
    lo, hi = band
    hundredths = F.lit(lo) + F.pmod(draw(id_col, seed, salt), F.lit(hi - lo + 1))
    return (hundredths.cast("decimal(5,0)") / F.lit(100)).cast("decimal(5,2)").cast("double")

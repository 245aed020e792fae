"""Seeded, repeatable hold-out split by a hash of a row's id.

A row's side depends only on the seed and its id, never on row order or partitioning, so the
split is the same on every run and every cluster size and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = float(1 << 32)


def split_hash(id_col: Column, seed: int = 0) -> Column:
    """First 8 hex digits of md5('<seed>:<id>') as an unsigned 32-bit integer (bigint)."""
    text = F.concat(F.lit(f"{seed}:"), id_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def is_held_out(id_col: Column, fraction: float, seed: int = 0) -> Column:
    """True when the row falls in the held-out fraction."""
    return split_hash(id_col, seed) < F.lit(fraction * TWO_32)


def fold_of(id_col: Column, folds: int, seed: int = 1) -> Column:
    """The cross-validation fold of a row, from 0: equal ranges of its hash."""
    return F.floor(split_hash(id_col, seed) * folds / F.lit(TWO_32)).cast("int")

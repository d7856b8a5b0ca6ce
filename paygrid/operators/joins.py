"""Joins of large row sets to smaller ones.

No join is told how to run. Spark broadcasts a side that its size estimate, or
the size measured while the job runs, shows to be small; otherwise both sides
shuffle on the key, and adaptive execution splits the partitions of hot keys
(one tenant may hold a third of all rows).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR_GROUPS = 64

#: When a stored table is cut to keys, these are told apart by their hash: so many numbers are broadcast at most, each with 64 buckets as its bits.
KEY_WORDS = 1 << 20


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[str, str]],
    how: str = "left",
    extra: Callable[[DataFrame, DataFrame], Column] | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join fact to dim on fact_col == dim_col pairs, plus an optional extra condition.

    Column names of the two sides must not clash except where the caller drops
    them afterwards.
    """
    return fact.join(dim, _condition(fact, dim, on, extra, null_safe), how)


def _condition(f, d, on, extra, null_safe) -> Column | None:
    cond = None
    for fc, dc in on:
        part = f[fc].eqNullSafe(d[dc]) if null_safe else f[fc] == d[dc]
        cond = part if cond is None else cond & part
    if extra is not None:
        e = extra(f, d)
        cond = e if cond is None else cond & e
    return cond


def has_key(
    fact: DataFrame,
    keys: DataFrame,
    on: Sequence[tuple[str, str]],
    flag: str,
    null_safe: bool = False,
) -> DataFrame:
    """Add a boolean column telling whether the fact row's key occurs in ``keys``."""
    dim_cols = [dc for _, dc in on]
    k = keys.select(*dim_cols).where(
        F.lit(True) if null_safe else _all_not_null(dim_cols)).distinct()
    renamed = k.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(dim_cols)]).withColumn(flag, F.lit(True))
    pairs = [(fc, f"_k{i}") for i, (fc, _) in enumerate(on)]
    out = lookup_join(fact, renamed, pairs, "left", null_safe=null_safe)
    return out.drop(*[f"_k{i}" for i in range(len(on))]).withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def pair_all(df: DataFrame, shared: DataFrame, name: str) -> DataFrame:
    """Every row of df with every row of ``shared``, whose rows are told apart by ``name``.

    For rules that hold for every tenant. Shared rows are dealt into groups by a
    hash of their name and df is copied once per group, so the work spreads over
    many tasks whatever the size of either table.
    """
    group = F.pmod(F.xxhash64(name), F.lit(PAIR_GROUPS)).cast("int").alias("_group")
    copies = df.withColumn("_group", F.explode(F.sequence(F.lit(0), F.lit(PAIR_GROUPS - 1))))
    return copies.join(shared.select("*", group), "_group").drop("_group")


def cut_to_keys(stored: DataFrame, column: str, requests: DataFrame, key: str) -> DataFrame:
    """The rows of ``stored`` whose ``column`` may equal a ``key`` of ``requests``; all that do are among them.

    For a large table that few requests concern: it is cut while it is read,
    before any shuffle, by the hash buckets of the requested keys. A few rows
    with other keys can stay, so an exact join has to follow. NULLs are cut.
    """
    return stored.where(F.col(column).isNotNull()).join(_buckets(requests, key), _in_buckets(column), "left_semi")


def left_by_keys(stored: DataFrame, column: str, requests: DataFrame, key: str) -> DataFrame:
    """The rows of ``stored`` that ``cut_to_keys`` cuts off, NULLs included."""
    return stored.join(_buckets(requests, key), F.col(column).isNotNull() & _in_buckets(column), "left_anti")


def _bucket(column: str) -> tuple[Column, Column]:
    """The number that holds the bucket of a key, and the bucket's bit in it."""
    return F.pmod(F.shiftright(F.xxhash64(column), 6), F.lit(KEY_WORDS)), F.expr(f"shiftleft(1L, cast(xxhash64({column}) & 63 AS int))")


def _buckets(requests: DataFrame, key: str) -> DataFrame:
    word, bit = _bucket(key)
    return F.broadcast(requests.where(F.col(key).isNotNull()).groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits")))


def _in_buckets(column: str) -> Column:
    word, bit = _bucket(column)
    return (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0)

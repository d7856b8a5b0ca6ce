"""Gap-free rising ids without a single-partition window.

A global ``row_number`` runs in one task and ``monotonically_increasing_id``
depends on how the data is split. Instead keys are cut into buckets by value
range, each bucket is ranked on its own (a bucket holds at most ``width``
distinct keys), and bucket offsets come from a prefix sum over the per-bucket
counts. The prefix sum itself recurses on the bucket table when that table is
too large for one task.

The rows to number are usually derived (accepted requests after several
checks), so ``assign_ids`` materialises them once in the shared checkpoint
folder; keys, per-bucket counts and the join back all read that copy instead of
recomputing the checks. The per-bucket counts are materialised too, so the
size check and the prefix sum read a small table. Ranks join back to the rows
on their key, which is unique on both sides, so a plain equi-join is used;
adaptive execution broadcasts it when it proves small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paygrid.operators.joins import lookup_join
from paygrid.session import checkpointed

BUCKET_WIDTH = 1 << 20
SINGLE_TASK_ROWS = 200_000


def _bucket_of(col: Column, width: int) -> Column:
    """floor(col / width) for a power-of-two width, exact for every long."""
    bits = width.bit_length() - 1
    if width != 1 << bits:
        raise ValueError("bucket width must be a power of two")
    return F.shiftright(col.cast("long"), bits)


def prefix_sums(df: DataFrame, order_col: str, value_col: str, out_col: str, width: int = 1 << 10,
                _level: int = 0) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over all rows with a smaller ``order_col``.

    ``order_col`` must be unique. Small inputs take one ordered window; larger
    ones are cut into value-range groups whose totals get their own prefix sum
    (recursively), and each group adds its offset to a window over its rows.
    """
    if df.limit(SINGLE_TASK_ROWS + 1).count() <= SINGLE_TASK_ROWS:
        w = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out_col, F.coalesce(F.sum(value_col).over(w), F.lit(0)).cast("long"))
    grp, tot, start, key = (f"_g{_level}", f"_t{_level}", f"_s{_level}", f"_k{_level}")
    grouped = df.withColumn(grp, _bucket_of(F.col(order_col), width))
    totals = grouped.groupBy(grp).agg(F.sum(value_col).cast("long").alias(tot))
    totals = prefix_sums(totals, grp, tot, start, width, _level + 1)
    joined = lookup_join(grouped, totals.select(F.col(grp).alias(key), start), [(grp, key)], "inner")
    w = Window.partitionBy(grp).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (joined.withColumn(out_col, (F.col(start) + F.coalesce(F.sum(value_col).over(w), F.lit(0))).cast("long"))
            .drop(grp, key, start))


def rank_keys(df: DataFrame, key: str, out_col: str = "rank", width: int = BUCKET_WIDTH) -> DataFrame:
    """Distinct non-NULL values of ``key`` with their 1-based rank in ascending order."""
    keys = df.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    b = keys.withColumn("_b", _bucket_of(F.col("_key"), width))
    counts = checkpointed(b.groupBy("_b").agg(F.count(F.lit(1)).alias("_n")))
    offsets = prefix_sums(counts, "_b", "_n", "_start").select(F.col("_b").alias("_bk"), "_start")
    joined = lookup_join(b, offsets, [("_b", "_bk")], "inner")
    w = Window.partitionBy("_b").orderBy("_key")
    return joined.select(F.col("_key").alias(key), (F.col("_start") + F.row_number().over(w)).cast("long").alias(out_col))


def next_id(table: DataFrame, id_col: str, start_if_empty: int = 1) -> Column:
    """1 + the largest stored id, as a scalar subquery (``start_if_empty`` for an empty table)."""
    return table.select(
        F.coalesce(F.max(id_col) + F.lit(1), F.lit(start_if_empty)).cast("long")).scalar()


def assign_ids(df: DataFrame, order_col: str, start: Column | int, out_col: str) -> DataFrame:
    """Give each row of df (unique in ``order_col``) the id start + rank - 1, in ``order_col`` order."""
    df = checkpointed(df)
    ranks = rank_keys(df, order_col, "_rank").withColumnRenamed(order_col, "_ok")
    start_col = start if isinstance(start, Column) else F.lit(start).cast("long")
    out = df.join(ranks, df[order_col] == ranks["_ok"], "left")
    return out.withColumn(out_col, (start_col + F.col("_rank") - F.lit(1)).cast("long")).drop("_ok", "_rank")

"""Per-group minimums joined back to the rows, without windows over whole groups.

A window partitioned by a business key sorts each group inside one task, so a
key holding a third of the rows becomes one huge task. Here the group minimum
is an aggregate (combined map-side before the shuffle) and is joined back with
a size-checked broadcast or a salted join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.operators.joins import lookup_join


def group_min(df: DataFrame, keys: Sequence[str], order_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the smallest ``order_col`` among rows with equal keys (NULLs equal)."""
    mins = df.groupBy(*keys).agg(F.min(order_col).alias(out_col))
    renamed = mins.select(*[F.col(k).alias(f"_g{i}") for i, k in enumerate(keys)], out_col)
    out = lookup_join(df, renamed, [(k, f"_g{i}") for i, k in enumerate(keys)], "left", null_safe=True)
    return out.drop(*[f"_g{i}" for i in range(len(keys))])


def duplicates(rows: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Rows whose business key repeats: (removed_id, kept_id), keeping the lowest id.

    Keys compare exactly and NULLs are equal. Identical copies of one row (the
    same id) count as one row, so a group needs two distinct ids to repeat.
    """
    base = rows.select(*keys, id_col).where(F.col(id_col).isNotNull())
    agg = base.groupBy(*keys).agg(F.min(id_col).alias("kept_id"), F.max(id_col).alias("_top"))
    groups = agg.where(F.col("kept_id") < F.col("_top")).select(
        *[F.col(k).alias(f"_g{i}") for i, k in enumerate(keys)], "kept_id")
    joined = lookup_join(base, groups, [(k, f"_g{i}") for i, k in enumerate(keys)], "inner", null_safe=True)
    return (joined.where(F.col(id_col) != F.col("kept_id"))
            .select(F.col(id_col).alias("removed_id"), "kept_id")
            .distinct())

"""Loading raw tables into a schema whose constraints hold.

Parents load before their children, and a rejected parent takes its children
along. Of rows with equal unique keys the one with the lowest id loads. A row
that is rejected for one key leaves its others free for later rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrid.functions import blank_as_null
from paygrid.operators.feed import first_of
from paygrid.operators.inserts import load_pay_rules
from paygrid.operators.joins import has_key
from paygrid.operators.payroll import rules_of
from paygrid.operators.quality import check_columns
from paygrid.session import saved
from paygrid.sources.schemas import REFERENCES, SCHEMAS, STORED_TABLES, UNIQUE_KEYS, primary_key


def repeated_rows(rows: DataFrame, row_id: str, keys: list[Column]) -> DataFrame:
    """Ids of the rows that equal an earlier loaded row in one of the ``keys``, which are texts without NULLs.

    Whether a row loads depends on rows with lower ids only. So all are taken as
    loaded first and then judged again until nothing changes, which is the
    result of loading them one by one. Only rows that share a key take part.
    """
    names = [f"_key{i}" for i in range(len(keys))]
    named = rows.select(F.col(row_id).alias("row_id"), *[k.alias(n) for k, n in zip(keys, names, strict=True)])
    shared = [named.join(named.groupBy(n).count().where("count > 1"), n, "left_semi").select(named.columns) for n in names]
    judged = saved(reduce(DataFrame.union, shared).distinct().withColumn("loads", F.lit(True)), "shared-keys")
    while True:
        now = judged.withColumnRenamed("loads", "before")
        for n in names:
            now = now.join(judged.where("loads").groupBy(n).agg(F.min("row_id").alias(f"{n}_first")), n, "left")
        first = reduce(Column.__and__, [F.col("row_id") <= F.coalesce(f"{n}_first", "row_id") for n in names])
        now = saved(now.select("row_id", *names, first.alias("loads"), "before"), "shared-keys")
        judged = now.drop("before")
        if now.where("loads != before").isEmpty():
            return judged.where("NOT loads").select("row_id")


def unique_keys(table: str) -> list[Column]:
    """The table's unique keys as text; NULLs are equal, and so is empty text."""
    value = lambda c: (blank_as_null(c) if SCHEMAS[table][c].dataType.simpleString() == "string" else F.col(c)).alias(c)
    return [F.to_json(F.struct(*[value(c) for c in columns])) for name, columns in UNIQUE_KEYS.values() if name == table]


def migrate_tables(tables) -> dict[str, DataFrame]:
    """Every stored table with ``reason``: NULL for rows that load, else the first constraint that a row breaks.

    Reasons are BAD_VALUE, UNKNOWN_PARENT and DUPLICATE. Copies of a row count as one.
    """
    bad = check_columns(tables).select("table_name", "row_id")
    rules = load_pay_rules(tables["pay_rules"], tables["companies"]).where("violation != 'UNKNOWN_PARENT'")
    bad = saved(bad.unionByName(rules.select(F.lit("pay_rules").alias("table_name"), F.col("rule_id").alias("row_id"))).distinct(), "bad-values")
    out: dict[str, DataFrame] = {}
    for name in STORED_TABLES:
        row_id = primary_key(name)
        rows = has_key(tables[name].dropDuplicates([row_id]), bad.where(F.col("table_name") == name), [(row_id, "row_id")], "_bad")
        orphan = F.lit(False)
        for child, column, parent, kind in REFERENCES:
            if child == name:
                loaded = out[parent].where("reason IS NULL")
                rows = has_key(rows, rules_of(loaded, kind) if kind else loaded, [(column, primary_key(parent))], f"_has_{column}")
                orphan = orphan | (F.col(column).isNotNull() & ~F.col(f"_has_{column}"))
        judged = rows.withColumn("reason", first_of([("BAD_VALUE", F.col("_bad")), ("UNKNOWN_PARENT", orphan)], "")).select(*tables[name].columns, "reason")
        if keys := unique_keys(name):
            judged = saved(judged, "judged")
            judged = has_key(judged, repeated_rows(judged.where("reason = ''"), row_id, keys), [(row_id, "row_id")], "_repeats")
            judged = judged.withColumn("reason", F.when(F.col("_repeats"), "DUPLICATE").otherwise(F.col("reason"))).drop("_repeats")
        out[name] = saved(judged.withColumn("reason", F.nullif("reason", F.lit(""))), "judged")
    return out


def rejected_rows(judged: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_id and reason of every row that doesn't load."""
    return reduce(DataFrame.unionByName, [rows.where("reason IS NOT NULL").select(F.lit(name).alias("table_name"), F.col(primary_key(name)).alias("row_id"), "reason")
                                          for name, rows in judged.items()])

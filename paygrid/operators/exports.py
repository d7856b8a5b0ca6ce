"""Tenant exports: every tenant's rows apart from all others, and what each export lacks.

A row belongs to the tenant it names. Pay rules without a tenant hold for all
and go into every export; other rows without a known tenant go into none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.operators.joins import has_key, pair_all
from paygrid.operators.payroll import rules_of
from paygrid.sources.schemas import REFERENCES, STORED_TABLES, primary_key


def _owner(name: str) -> str:
    return "company_id" if name == "companies" else "fk_company_id"


def _tenants(tables) -> DataFrame:
    return tables["companies"].select(F.col("company_id").alias("tenant")).where("tenant IS NOT NULL").distinct()


def _own_rows(tables, name: str) -> DataFrame:
    """Rows that name a known tenant, in column ``tenant``; a row stored twice comes once."""
    return tables[name].distinct().withColumn("tenant", F.col(_owner(name))).join(_tenants(tables), "tenant", "left_semi")


def _shared_rules(tables) -> DataFrame:
    return tables["pay_rules"].where("fk_company_id IS NULL").distinct()


def tenant_rows(tables, name: str) -> DataFrame:
    """The table's rows as they are exported, with the tenant whose export holds them."""
    own = _own_rows(tables, name)
    return own.unionByName(pair_all(_tenants(tables), _shared_rules(tables), "rule_id")) if name == "pay_rules" else own


def unclaimed_rows(tables, name: str) -> DataFrame:
    """The table's rows that no export holds."""
    rows = tables[name].where("fk_company_id IS NOT NULL") if name == "pay_rules" else tables[name]
    return rows.distinct().join(_tenants(tables), F.col(_owner(name)) == F.col("tenant"), "left_anti")


def _with_outside(tables, name: str) -> DataFrame:
    """Own rows with ``outside``: whether a reference names a row that the same export lacks."""
    rows, outside = _own_rows(tables, name), F.lit(False)
    for i, (child, column, parent, kind) in enumerate(REFERENCES):
        if child != name or parent == "companies":  # the tenant itself is always there
            continue
        held = rules_of(tables[parent], kind) if kind else tables[parent]
        keys = held.select(F.col(_owner(parent)).alias("_owner"), F.col(primary_key(parent)).alias("_pk"))
        rows = has_key(rows, keys, [("tenant", "_owner"), (column, "_pk")], f"_in{i}")
        found = F.col(f"_in{i}")
        if parent == "pay_rules":
            rows = has_key(rows, keys.where("_owner IS NULL"), [(column, "_pk")], f"_shared{i}")
            found = found | F.col(f"_shared{i}")
        outside = outside | (F.col(column).isNotNull() & ~found)
    return rows.select("tenant", outside.alias("outside"))


def export_manifest(tables) -> DataFrame:
    """One row per tenant and table, empty ones too: rows exported, and how many refer to a row outside the export."""
    tenants = _tenants(tables)
    count, outside = F.count("*").alias("row_count"), F.count_if("outside").alias("outside_refs")
    parts = [tenants.select("tenant", F.explode(F.array(*map(F.lit, STORED_TABLES))).alias("table_name"),
                            F.lit(0).cast("long").alias("row_count"), F.lit(0).cast("long").alias("outside_refs"))]
    parts += [_with_outside(tables, name).groupBy("tenant").agg(count, outside).withColumn("table_name", F.lit(name)) for name in STORED_TABLES]
    shared = _shared_rules(tables).agg(count).select(F.lit("pay_rules").alias("table_name"), "row_count", F.lit(0).cast("long").alias("outside_refs"))
    parts.append(pair_all(tenants, shared, "table_name"))
    return (reduce(DataFrame.unionByName, parts).groupBy(F.col("tenant").alias("company_id"), "table_name")
            .agg(F.sum("row_count").alias("row_count"), F.sum("outside_refs").alias("outside_refs")))

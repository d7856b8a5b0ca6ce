"""Duplicate removal by business key, keeping the lowest primary key.

Each rule reports (removed_id, kept_id). Keys compare exactly, NULLs equal,
except for tenants' tax numbers, where a missing number is never a duplicate.
Group minimums are aggregates combined before the shuffle, so a hot key does
not end up sorted inside one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.functions import is_blank, to_second
from paygrid.operators.grouping import duplicates
from paygrid.operators.joins import cut_to_keys
from paygrid.operators.payroll import rules_of
from paygrid.session import checkpointed
from paygrid.sources.schemas import REFERENCES, primary_key

# Rule name -> (table, rule kind for pay_rules or None, business key).
RULES: dict[str, tuple[str, str | None, tuple[str, ...]]] = {
    "dedupe_companies": ("companies", None, ("tax_number",)),
    "dedupe_users": ("users", None, ("company_id", "username")),
    "dedupe_departments": ("departments", None, ("fk_company_id", "department_name")),
    "dedupe_job_titles": ("job_titles", None, ("fk_company_id", "title_name")),
    "dedupe_employees": ("employees", None, ("fk_company_id", "national_id")),
    "dedupe_contracts": ("employee_contracts", None, ("fk_employee_id", "contract_start_date")),
    "dedupe_tax_slabs": ("pay_rules", "TAX_SLAB", ("fk_company_id", "min_income", "max_income")),
    "dedupe_statutory_parameters": ("pay_rules", "STATUTORY_RATE", ("fk_company_id", "rule_name", "effective_date")),
    "dedupe_allowance_types": ("pay_rules", "ALLOWANCE_TYPE", ("fk_company_id", "rule_name")),
    "dedupe_deduction_types": ("pay_rules", "DEDUCTION_TYPE", ("fk_company_id", "rule_name")),
    "dedupe_attendance": ("attendance_records", None, ("fk_employee_id", "record_month", "record_year")),
    "dedupe_allowances": ("employee_allowances", None, ("fk_employee_id", "fk_allowance_type_id", "payment_date")),
    "dedupe_deductions": ("employee_deductions", None, ("fk_employee_id", "fk_deduction_type_id", "deduction_date")),
    "dedupe_payrolls": ("payroll_summary", None, ("fk_employee_id", "period_month", "period_year")),
    "dedupe_logs": ("payroll_logs", None, ("fk_payroll_id", "fk_user_id", "action_type", "action_timestamp")),
}


def users_from_requests(requests: DataFrame) -> DataFrame:
    """User rows built from distinct ADD_USER requests that carry a user id."""
    return requests.where((F.col("op") == F.lit("ADD_USER")) & F.col("user_id").isNotNull()).select(
        "user_id", "company_id", F.col("name_text").alias("username"), "email", "role")


def _rows(tables, table: str, kind: str | None) -> DataFrame:
    if table == "users":
        return tables["users"]
    df = tables[table]
    return rules_of(df, kind) if kind else df


def removals(tables, rule: str) -> DataFrame:
    """(removed_id, kept_id) for one named rule."""
    table, kind, key = RULES[rule]
    df = _rows(tables, table, kind)
    pk = "user_id" if table == "users" else primary_key(table)
    if rule == "dedupe_companies":
        df = df.where(~is_blank("tax_number"))
    return duplicates(df, key, pk)


def logs_by_second(payroll_logs: DataFrame) -> DataFrame:
    """Log rows repeating payroll, user and action within one whole second (fractions dropped)."""
    df = payroll_logs.withColumn("_sec", to_second("action_timestamp"))
    return duplicates(df, ("fk_payroll_id", "fk_user_id", "action_type", "_sec"), "log_id")


def without(df: DataFrame, id_col: str, removed: DataFrame) -> DataFrame:
    """df minus the rows whose id was removed; rows delivered twice keep one copy."""
    r = removed.select(F.col("removed_id").alias("_rid"))
    return df.join(r, df[id_col] == r["_rid"], "left_anti")


def single_copies(df: DataFrame, id_col: str) -> DataFrame:
    """Rows delivered twice (identical, same id) reduced to one."""
    return df.dropDuplicates([id_col])


# Parent table for a removal rule, as it appears in REFERENCES.
_PARENT_OF_RULE = {
    "dedupe_companies": "companies",
    "dedupe_departments": "departments",
    "dedupe_job_titles": "job_titles",
    "dedupe_employees": "employees",
    "dedupe_allowance_types": "pay_rules",
    "dedupe_deduction_types": "pay_rules",
}
_KIND_OF_REFERENCE = {"fk_allowance_type_id": "dedupe_allowance_types", "fk_deduction_type_id": "dedupe_deduction_types"}


def _reference_rule(col: str, parent: str) -> str | None:
    if parent == "pay_rules":
        return _KIND_OF_REFERENCE.get(col)
    for rule, p in _PARENT_OF_RULE.items():
        if p == parent:
            return rule
    return None


def stored_removals(tables, rules=tuple(RULES)) -> DataFrame:
    """(rule, removed_id, kept_id) of the given rules, computed in one job and kept in the shared checkpoint folder.

    The references to removed rows and the cleaned tables all use the removals;
    reading them back from one small table avoids scanning each table again for
    every use.
    """
    return checkpointed(reduce(lambda a, b: a.unionByName(b), [
        removals(tables, rule).select(F.lit(rule).alias("rule"), "removed_id", "kept_id") for rule in rules]))


def by_rule(removed: DataFrame) -> dict[str, DataFrame]:
    """The removals of each rule by itself."""
    return {rule: removed.where(F.col("rule") == F.lit(rule)).select("removed_id", "kept_id") for rule in RULES}


def references_to(tables, removed: DataFrame) -> DataFrame:
    """Every reference of a stored row to a removed parent, with the surviving parent's id as ``kept_id``.

    Each child table is scanned once: its rows are spread into one row per
    reference, cut to the removed parents' hash buckets while they are read, and
    joined to the removals of all rules together.
    """
    columns: dict[str, list] = {}
    for child, col, parent, _kind in REFERENCES:
        rule = _reference_rule(col, parent)
        if rule is not None:
            columns.setdefault(child, []).append(F.struct(
                F.lit(parent).alias("parent_table"), F.lit(col).alias("child_column"), F.lit(rule).alias("rule"), F.col(col).alias("removed_id")))
    spread = reduce(lambda a, b: a.unionByName(b), [
        tables[child].select(F.lit(child).alias("child_table"), F.col(primary_key(child)).alias("child_id"), F.inline(F.array(*refs)))
        for child, refs in columns.items()])
    parent = F.struct("rule", "removed_id")
    spread = cut_to_keys(spread.withColumn("_parent", parent), "_parent", removed.withColumn("_parent", parent), "_parent")
    return spread.drop("_parent").join(removed, ["rule", "removed_id"])


def blockers(tables, removed: DataFrame) -> DataFrame:
    """Stored rows, not removed themselves, that reference a removed parent."""
    table_of = F.create_map(*[F.lit(x) for rule, (table, _kind, _key) in RULES.items() for x in (rule, table)])
    gone = removed.select(table_of[F.col("rule")].alias("child_table"), F.col("removed_id").alias("child_id"))
    return (references_to(tables, removed).join(gone, ["child_table", "child_id"], "left_anti")
            .select("parent_table", F.col("removed_id").alias("parent_id"), "child_table", "child_id").distinct())


def dedupe_tables(tables, removed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every table without its removed rows (one copy kept of rows delivered twice)."""
    out = {}
    for rule, (table, kind, _key) in RULES.items():
        if table == "pay_rules":
            continue
        pk = "user_id" if table == "users" else primary_key(table)
        out[table] = single_copies(without(tables[table], pk, removed[rule]), pk)
    gone = reduce(lambda a, b: a.unionByName(b), [
        removed[r] for r in RULES if RULES[r][0] == "pay_rules"])
    out["pay_rules"] = without(tables["pay_rules"], "rule_id", gone)
    return out


REPARENT_PARENTS = ("dedupe_companies", "dedupe_departments", "dedupe_job_titles", "dedupe_employees",
                    "dedupe_allowance_types", "dedupe_deduction_types")


def reparent_changes(tables) -> DataFrame:
    """Child references to removed duplicate parents, with the surviving parent's id."""
    return references_to(tables, stored_removals(tables, REPARENT_PARENTS)).select(
        "child_table", "child_column", "child_id", F.col("removed_id").alias("old_value"), F.col("kept_id").alias("new_value")).distinct()


def apply_reparent(tables, changes: DataFrame) -> dict[str, DataFrame]:
    """Child tables with references repointed to surviving parents."""
    out = {}
    for child, col, parent, _kind in REFERENCES:
        if _reference_rule(col, parent) is None:
            continue
        df = out.get(child, tables[child])
        cid = primary_key(child)
        m = changes.where((F.col("child_table") == F.lit(child)) & (F.col("child_column") == F.lit(col))).select(
            F.col("child_id").alias("_cid"), F.col("old_value").alias("_old"), F.col("new_value").alias("_new"))
        j = df.join(m, (df[cid] == m["_cid"]) & (df[col] == m["_old"]), "left")
        out[child] = j.withColumn(col, F.coalesce("_new", F.col(col))).drop("_cid", "_old", "_new")
    return out

"""Key, reference, column and domain checks over stored tables.

Parquet enforces no constraints, so each rule of the payroll schema is a job
that returns the rows breaking it. Each table is read once per check; all of a
table's column rules are evaluated in one pass and exploded into violations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paygrid.functions import blank_as_null, is_blank, money_lit, ts_lit
from paygrid.operators.joins import cut_to_keys, lookup_join, pair_all
from paygrid.operators.payroll import rules_of
from paygrid.session import saved
from paygrid.sources.schemas import (
    MAX_BYTES, MAX_DIGITS, NOT_NULL, OPEN_BRACKET_CAP, REFERENCES, SCHEMAS, STORED_TABLES, UNIQUE_KEYS,
    primary_key,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_keys(tables) -> DataFrame:
    """Key values stored more than once, and NULL keys, per table."""
    out = []
    for name in STORED_TABLES:
        pk = primary_key(name)
        counts = tables[name].groupBy(F.col(pk).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
        v = counts.where(F.col("key_value").isNull() | (F.col("row_count") > 1)).select(
            F.lit(name).alias("table_name"),
            F.when(F.col("key_value").isNull(), F.lit("NULL_KEY")).otherwise(F.lit("DUPLICATE_KEY")).alias("rule"),
            "key_value", "row_count")
        out.append(v)
    return _union(out)


def _parent_keys(tables, parent: str, kind: str | None) -> DataFrame:
    df = tables[parent]
    if kind is not None:
        df = rules_of(df, kind)
    return df.select(F.col(primary_key(parent)).alias("_pk")).where(F.col("_pk").isNotNull())


def check_foreign_keys(tables) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row; tenants are not compared.

    Only distinct references are compared with the parents, as one parent may
    have a large part of all rows. The rows of those without parent are then
    looked up in a second pass over the child tables.
    """
    references = [(child, col, parent, kind, f"{child}.{col}") for child, col, parent, kind in REFERENCES]
    missing = saved(_union([
        lookup_join(tables[child].select(F.col(col).alias("_missing")).where("_missing IS NOT NULL").distinct(),
                    _parent_keys(tables, parent, kind), [("_missing", "_pk")], "left_anti").withColumn("_reference", F.lit(name))
        for child, col, parent, kind, name in references]), "missing-parents")
    out = []
    for child, col, _, _, name in references:
        rows = tables[child].select(F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
                                    F.col(primary_key(child)).alias("child_id"), F.col(col).alias("missing_value"))
        own = missing.where(F.col("_reference") == name)
        rows = cut_to_keys(rows, "missing_value", own, "_missing")
        out.append(lookup_join(rows, own, [("missing_value", "_missing")], "left_semi").distinct())
    return _union(out)


def check_unique_keys(tables, nulls_distinct: bool = False) -> DataFrame:
    """Rows in a group of two or more with equal composite key (NULLs equal, empty text as NULL)."""
    out = []
    for key_name, (table, cols) in UNIQUE_KEYS.items():
        pk = primary_key(table)
        schema = SCHEMAS[table]
        keyed = tables[table].select(
            F.col(pk).alias("row_id"),
            *[(blank_as_null(c) if schema[c].dataType.simpleString() == "string" else F.col(c)).alias(f"_k{i}")
              for i, c in enumerate(cols)])
        if nulls_distinct:
            keyed = keyed.where(reduce(lambda a, b: a & b, [F.col(f"_k{i}").isNotNull() for i in range(len(cols))]))
        keys = [f"_k{i}" for i in range(len(cols))]
        sizes = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_size"))
        big = sizes.where(F.col("group_size") > 1).select(*[F.col(k).alias(f"_g{k}") for k in keys], "group_size")
        rows = lookup_join(keyed, big, [(k, f"_g{k}") for k in keys], "inner", null_safe=True)
        out.append(rows.select(F.lit(key_name).alias("key_name"), "row_id", "group_size"))
    return _union(out)


def _violations(df: DataFrame, checks: list[tuple[str, str, Column]], id_col: str, table: str) -> DataFrame:
    """One pass over df: an array of (column, rule) for every failing check, exploded."""
    arr = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"))) for col, rule, cond in checks
    ]))
    return (df.select(F.col(id_col).alias("row_id"), F.explode(arr).alias("_v"))
            .select(F.lit(table).alias("table_name"), "row_id", "_v.column_name", "_v.rule")
            .distinct())


def check_columns(tables) -> DataFrame:
    """Stored values breaking NOT NULL (empty text counts), UTF-8 byte limits or digit limits."""
    out = []
    for name in STORED_TABLES:
        schema = SCHEMAS[name]
        checks = []
        for c in NOT_NULL[name]:
            cond = is_blank(c) if schema[c].dataType.simpleString() == "string" else F.col(c).isNull()
            checks.append((c, "NOT_NULL", cond))
        for c, n in MAX_BYTES[name]:
            checks.append((c, "TOO_LONG", F.coalesce(F.octet_length(c) > F.lit(n), F.lit(False))))
        for c, n in MAX_DIGITS.get(name, ()):
            checks.append((c, "TOO_MANY_DIGITS", F.coalesce(F.abs(F.col(c).cast("long")) >= F.lit(10 ** n), F.lit(False))))
        if checks:
            out.append(_violations(tables[name], checks, primary_key(name), name))
    return _union(out)


def check_delete_restrict(tables, requests: DataFrame) -> DataFrame:
    """Child rows that forbid deleting the employees named by DELETE_EMPLOYEE requests."""
    named = requests.where(F.col("op") == F.lit("DELETE_EMPLOYEE")).select(
        F.col("employee_id").alias("_vid")).where(F.col("_vid").isNotNull()).distinct()
    victims = saved(cut_to_keys(tables["employees"], "employee_id", named, "_vid").select("employee_id").join(
        named, F.col("employee_id") == F.col("_vid"), "left_semi").distinct(), "victims")
    out = []
    for child in ("employee_contracts", "attendance_records", "employee_allowances", "employee_deductions",
                  "payroll_summary"):
        c = cut_to_keys(tables[child], "fk_employee_id", victims, "employee_id").select(
            F.col("fk_employee_id").alias("_ceid"), F.col(primary_key(child)).alias("child_id"))
        hit = c.join(victims, c["_ceid"] == victims["employee_id"], "inner")
        out.append(hit.select("employee_id", F.lit(child).alias("child_table"), "child_id").distinct())
    return _union(out)


TENANT_PAIRS = (
    ("employees", "fk_department_id", "departments"),
    ("employees", "fk_job_title_id", "job_titles"),
    ("employee_contracts", "fk_employee_id", "employees"),
    ("attendance_records", "fk_employee_id", "employees"),
    ("employee_allowances", "fk_employee_id", "employees"),
    ("employee_deductions", "fk_employee_id", "employees"),
    ("payroll_summary", "fk_employee_id", "employees"),
    ("employee_allowances", "fk_allowance_type_id", "pay_rules"),
    ("employee_deductions", "fk_deduction_type_id", "pay_rules"),
    ("payroll_logs", "fk_payroll_id", "payroll_summary"),
)


def check_tenant_consistency(tables) -> DataFrame:
    """Rows whose tenant differs from that of the existing parent they reference."""
    out = []
    for child, col, parent in TENANT_PAIRS:
        c = tables[child].select(F.col(primary_key(child)).alias("child_id"), F.col(col).alias("parent_id"),
                                 F.col("fk_company_id").alias("child_company_id")).where(
            F.col("parent_id").isNotNull() & F.col("child_company_id").isNotNull())
        p = tables[parent].select(F.col(primary_key(parent)).alias("_pid"),
                                  F.col("fk_company_id").alias("parent_company_id")).where(
            F.col("parent_company_id").isNotNull())
        if parent in ("employees", "payroll_summary"):
            hit = c.join(p, c["parent_id"] == p["_pid"], "inner")
        else:
            hit = lookup_join(c, p, [("parent_id", "_pid")], "inner")
        hit = hit.where(F.col("child_company_id") != F.col("parent_company_id"))
        out.append(hit.select(F.lit(child).alias("child_table"), "child_id", F.lit(parent).alias("parent_table"),
                              "parent_id", "child_company_id", "parent_company_id").distinct())
    return _union(out)


def check_active_contracts(employees, contracts) -> DataFrame:
    """Employees whose number of contracts with is_active exactly 1 is not one."""
    n = contracts.where(F.col("is_active") == F.lit(1)).groupBy(F.col("fk_employee_id").alias("_eid")).agg(
        F.count(F.lit(1)).alias("_n"))
    e = employees.select("employee_id", F.col("fk_company_id").alias("company_id"))
    rows = e.join(n, e["employee_id"] == n["_eid"], "left").withColumn(
        "active_contracts", F.coalesce("_n", F.lit(0)).cast("long"))
    return rows.where(F.col("active_contracts") != F.lit(1)).select("employee_id", "company_id", "active_contracts")


def _domain(df: DataFrame, table: str, checks: list[tuple[str, Column]]) -> DataFrame:
    id_col = primary_key(table)
    arr = F.array_compact(F.array(*[
        F.when(F.coalesce(bad, F.lit(False)),
               F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
        for c, bad in checks]))
    return (df.select(F.col(id_col).alias("row_id"), F.explode(arr).alias("_v"))
            .select(F.lit(table).alias("table_name"), "row_id", "_v.column_name", "_v.value").distinct())


def check_domains(tables) -> DataFrame:
    """Stored values outside their business domain; NULL passes every rule."""
    rules = tables["pay_rules"]
    kind = F.col("rule_kind")
    return _union([
        _domain(tables["attendance_records"], "attendance_records", [
            ("record_month", ~F.col("record_month").between(1, 12)),
            ("worked_days", ~F.col("worked_days").between(0, 31)),
            ("overtime_hours", F.col("overtime_hours") < 0),
        ]),
        _domain(tables["payroll_summary"], "payroll_summary", [
            ("period_month", ~F.col("period_month").between(1, 12)),
        ]),
        _domain(tables["employee_contracts"], "employee_contracts", [
            ("is_active", ~F.col("is_active").isin(0, 1)),
        ]),
        _domain(tables["employees"], "employees", [
            ("children_count", F.col("children_count") < 0),
            ("national_id", ~F.col("national_id").rlike(r"^[0-9]{11}\z")),
        ]),
        _domain(rules, "pay_rules", [
            ("is_taxable", ~F.col("is_taxable").isin(0, 1)),
            ("rate", (kind == F.lit("STATUTORY_RATE")) & ~F.col("rate").between(0, 1)),
            ("tax_rate", (kind == F.lit("TAX_SLAB")) & ~F.col("tax_rate").between(0, 100)),
        ]),
    ])


def check_tax_slabs(pay_rules) -> DataFrame:
    """Overlaps and gaps between adjacent brackets of the global set and of each tenant's set."""
    s = rules_of(pay_rules, "TAX_SLAB").where(F.col("min_income").isNotNull()).select(
        F.col("fk_company_id").alias("company_id"), F.col("rule_id").alias("slab_id"), "min_income", "max_income")
    w = Window.partitionBy("company_id").orderBy("min_income", "slab_id")
    s = s.withColumns({
        "next_slab_id": F.lead("slab_id").over(w),
        "_next_min": F.lead("min_income").over(w),
    }).where(F.col("next_slab_id").isNotNull())
    issue = (F.when(F.col("_next_min") <= F.coalesce("max_income", money_lit(OPEN_BRACKET_CAP)), F.lit("OVERLAP"))
             .when(F.col("_next_min") > F.col("max_income") + money_lit("0.01"), F.lit("GAP")))
    return s.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "company_id", "slab_id", "next_slab_id", "issue")


def reconcile_payroll(payroll_summary, allowances, deductions, pay_rules) -> DataFrame:
    """Stored payroll rows whose net differs by more than a cent from gross - tax - deductions + exempt."""
    types = rules_of(pay_rules, "ALLOWANCE_TYPE").select(F.col("rule_id").alias("_tid"), F.col("is_taxable").alias("_tx"))
    a = allowances.select("emp_allowance_id", "fk_employee_id", "fk_allowance_type_id", "amount", "payment_date")
    a = lookup_join(a, types, [("fk_allowance_type_id", "_tid")], "left")
    a = a.where(F.coalesce(F.col("_tx") != F.lit(1), F.lit(True)))
    a = (a.groupBy("fk_employee_id", "emp_allowance_id")
         .agg(F.max("amount").alias("amount"), F.max("payment_date").alias("d"))
         .groupBy(F.col("fk_employee_id").alias("_e"), F.year("d").alias("_y"), F.month("d").alias("_m"))
         .agg(F.sum("amount").alias("_exempt")))
    d = (deductions.groupBy("fk_employee_id", "emp_deduction_id")
         .agg(F.max("amount").alias("amount"), F.max("deduction_date").alias("d"))
         .groupBy(F.col("fk_employee_id").alias("_e2"), F.year("d").alias("_y2"), F.month("d").alias("_m2"))
         .agg(F.sum("amount").alias("_ded")))
    p = payroll_summary.where(F.col("period_month").between(1, 12)).select(
        "payroll_id", "fk_employee_id", "period_month", "period_year", "gross_salary", "total_tax", "net_salary")
    p = p.join(a, (p["fk_employee_id"] == a["_e"]) & (p["period_year"] == a["_y"]) & (p["period_month"] == a["_m"]), "left")
    p = p.join(d, (p["fk_employee_id"] == d["_e2"]) & (p["period_year"] == d["_y2"]) & (p["period_month"] == d["_m2"]), "left")
    expected = (F.col("gross_salary") - F.col("total_tax") - F.coalesce("_ded", F.lit(0))
                + F.coalesce("_exempt", F.lit(0))).cast("decimal(20,2)")
    p = p.withColumn("expected_net", expected)
    p = p.withColumn("difference", (F.col("net_salary") - F.col("expected_net")).cast("decimal(21,2)"))
    return p.where(F.abs("difference") > money_lit("0.01")).select("payroll_id", "net_salary", "expected_net", "difference")


def effective_statutory_rates(companies, pay_rules, cutoff) -> DataFrame:
    """Per tenant and contribution name: the newest own rate by the cut-off, else the newest global one."""
    cand = rules_of(pay_rules, "STATUTORY_RATE").where(
        (F.col("effective_date") <= ts_lit(cutoff)) & F.col("rule_name").isNotNull())
    best = F.max(F.struct("effective_date", "rule_id", "rate")).alias("_b")
    own = (cand.where(F.col("fk_company_id").isNotNull()).groupBy("fk_company_id", "rule_name").agg(best)
           .select(F.col("fk_company_id").alias("company_id"), "rule_name", "_b.*", F.lit(True).alias("from_tenant")))
    tenants = companies.select("company_id").where(F.col("company_id").isNotNull()).distinct()
    own = own.join(tenants, "company_id", "left_semi")
    shared = (cand.where(F.col("fk_company_id").isNull()).groupBy("rule_name").agg(best)
              .select("rule_name", "_b.*", F.lit(False).alias("from_tenant")))
    shared_all = pair_all(tenants, shared, "rule_name")
    shared_all = shared_all.join(own.select("company_id", "rule_name"), ["company_id", "rule_name"], "left_anti")
    return own.unionByName(shared_all).select(
        "company_id", "rule_name", "rule_id", "rate", "effective_date", "from_tenant")


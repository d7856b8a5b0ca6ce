"""Multi-step jobs and the writing of their results.

Every job that changes stored data writes the changed tables, with the rows
derived from the change (opening attendance, audit logs), into a new folder.
Steps that feed later steps are checkpointed into the shared folder named by
``spark.checkpoint.dir``, which cuts the plan and survives lost executors.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.operators import changes as ch
from paygrid.operators import derived as dv
from paygrid.operators import inserts as ins
from paygrid.operators import payroll as pay
from paygrid.operators import reports as rep
from paygrid.operators.dedupe import dedupe_tables, apply_reparent, without, REPARENT_PARENTS, removals
from paygrid.operators.feed import Applied
from paygrid.operators.ids import assign_ids, next_id
from paygrid.operators.replay import apply_requests, judge_requests
from paygrid.plans.sinks import write_table, write_tables
from paygrid.session import checkpointed
from paygrid.sources.schemas import SCHEMAS, STORED_TABLES


def _derived_rows(tables, applied: Applied, name: str) -> dict[str, DataFrame]:
    """Rows a change implies in other tables: attendance for hires, audit logs for payroll."""
    extra: dict[str, DataFrame] = {}
    logs = tables["payroll_logs"]
    if name == "add_employees":
        extra["attendance_records"] = dv.attendance_layout(dv.open_attendance(applied.accepted(), tables["attendance_records"]))
    if name == "add_payrolls":
        extra["payroll_logs"] = dv.as_log_table(dv.audit_rows(dv.payroll_events(applied.accepted(), None, None), logs))
    if name == "amend_payrolls":
        extra["payroll_logs"] = dv.as_log_table(dv.audit_rows(dv.payroll_events(None, applied.accepted(), None), logs))
    if name == "delete_payrolls":
        extra["payroll_logs"] = dv.as_log_table(
            dv.audit_rows(dv.payroll_events(None, None, applied.accepted()), logs))
    if name == "delete_employees":
        extra["payroll_logs"] = dv.as_log_table(dv.employee_delete_logs(applied.accepted(), tables["payroll_summary"], logs))
    return extra


def new_versions(tables, applied: Applied, name: str) -> dict[str, DataFrame]:
    """Every table the change touches, in its new form."""
    out = dict(applied.tables)
    for table, rows in applied.appended.items():
        if table == "attendance_records" and table in out:
            continue
        base = out.get(table, tables[table] if table != "users" else None)
        out[table] = rows if base is None else base.unionByName(rows.select(*base.columns))
    for table, rows in _derived_rows(tables, applied, name).items():
        base = out.get(table, tables[table])
        out[table] = base.unionByName(rows.select(*base.columns))
    return out


def commit_applied(tables, applied: Applied, name: str, out_dir: str) -> dict[str, str]:
    """Write the changed tables and the rejected requests of one operation."""
    paths = write_tables(new_versions(tables, applied, name), out_dir)
    if applied.rejects is not None:
        paths["rejects"] = write_table(applied.rejects, f"{out_dir}/rejects", name)
    return paths


def commit_ingest(checked: DataFrame, out_dir: str) -> dict[str, str]:
    """Valid requests once each, partitioned by received date; the rest quarantined with their reason."""
    valid = checked.where(F.col("valid")).drop("valid", "reason").withColumn("received_date", F.to_date("received_at"))
    bad = checked.where(~F.col("valid"))
    return {
        "valid": write_table(valid, out_dir, "hr_requests_valid", partition_by=("received_date",)),
        "quarantine": write_table(bad, out_dir, "hr_requests_quarantine"),
    }


def commit_rules(checked: DataFrame, out_dir: str) -> dict[str, str]:
    paths = write_tables(ins.typed_rule_tables(checked), out_dir)
    paths["quarantine"] = write_table(checked.where(F.col("violation").isNotNull()), out_dir, "pay_rules_quarantine")
    return paths


def commit_purge(tables, removed: DataFrame, kept: DataFrame, out_dir: str, now) -> dict[str, str]:
    logs = tables["payroll_logs"]
    new_logs = logs.unionByName(dv.delete_logs(removed, logs, now))
    return write_tables({"payroll_summary": kept, "payroll_logs": new_logs}, out_dir)


def commit_dedupe(tables, removed: dict[str, DataFrame], blockers: DataFrame, out_dir: str, now) -> dict[str, str]:
    """Write all cleaned tables, or nothing when any blocker exists."""
    if not blockers.isEmpty():
        return {"blockers": write_table(blockers, out_dir, "dedupe_blockers")}
    clean = dedupe_tables(tables, removed)
    gone = removed["dedupe_payrolls"].select(F.col("removed_id").alias("_r"))
    p = tables["payroll_summary"]
    removed_pay = p.join(gone, p["payroll_id"] == gone["_r"], "left_semi").select(
        "payroll_id", F.col("fk_company_id").alias("company_id"))
    clean["payroll_logs"] = clean["payroll_logs"].unionByName(dv.delete_logs(removed_pay, tables["payroll_logs"], now))
    return write_tables(clean, out_dir)


def commit_reparent(tables, changes: DataFrame, out_dir: str) -> dict[str, str]:
    """Children repointed first, then parents written without their removed duplicates."""
    repointed = apply_reparent(tables, changes)
    parents = {"dedupe_companies": "companies", "dedupe_departments": "departments",
               "dedupe_job_titles": "job_titles", "dedupe_employees": "employees"}
    rule_rows = reduce(lambda a, b: a.unionByName(b), [
        removals(tables, r) for r in ("dedupe_allowance_types", "dedupe_deduction_types")])
    cleaned = dict(repointed)
    for rule in REPARENT_PARENTS:
        if rule in parents:
            table = parents[rule]
            base = cleaned.get(table, tables[table])
            cleaned[table] = without(base, SCHEMAS[table].fieldNames()[0], removals(tables, rule))
    cleaned["pay_rules"] = without(cleaned.get("pay_rules", tables["pay_rules"]), "rule_id", rule_rows)
    return write_tables(cleaned, out_dir)


def commit_removals(tables, table: str, removed: DataFrame, out_dir: str, now) -> dict[str, str]:
    """One table without the removed duplicates; for payroll rows also a DELETE log each."""
    key = "user_id" if table == "users" else SCHEMAS[table].fieldNames()[0]
    changed = {table: without(tables[table], key, removed)}
    if table == "payroll_summary":
        gone = tables[table].join(removed.select(F.col("removed_id").alias(key)), key, "left_semi").select(key, F.col("fk_company_id").alias("company_id"))
        changed["payroll_logs"] = tables["payroll_logs"].unionByName(dv.delete_logs(gone, tables["payroll_logs"], now))
    return write_tables(changed, out_dir)


def commit_appended(tables, table: str, rows: DataFrame, out_dir: str) -> dict[str, str]:
    """One table with new rows after its stored ones."""
    return write_tables({table: tables[table].unionByName(rows)}, out_dir)


# ---------------------------------------------------------------- payroll storing

def stored_payroll(rows: DataFrame, tables) -> DataFrame:
    """Payroll rows in the stored layout with new ids.

    Ids start after the largest one that is stored or that a log mentions, as
    the logs of removed payroll rows stay and must not attach to new rows.
    """
    used = tables["payroll_summary"].select("payroll_id").unionByName(tables["payroll_logs"].select(F.col("fk_payroll_id").alias("payroll_id")))
    with_ids = assign_ids(rows, "employee_id", next_id(used, "payroll_id", 1), "payroll_id")
    return with_ids.select(
        "payroll_id", F.col("employee_id").alias("fk_employee_id"), F.col("company_id").alias("fk_company_id"),
        "period_month", "period_year", "gross_salary", "net_salary", "total_tax", "payment_status", "payment_date")


def store_payroll_run(tables, period: pay.PayPeriod, now: dt.datetime, out_dir: str | None = None,
                      strict: bool = False) -> dict[str, DataFrame]:
    """Run payroll for the period and return (and optionally write) the new payroll and log tables.

    With ``strict`` any reject stops the run before anything is written.
    """
    calc = checkpointed(pay.payroll_calculation(tables, period))
    rejects = pay.payroll_rejects(calc)
    if strict and not rejects.isEmpty():
        raise ValueError("payroll run has rejected employees; nothing stored")
    new_rows = checkpointed(stored_payroll(pay.payroll_rows(calc, period, now), tables))
    logs = dv.insert_logs(new_rows, tables["payroll_logs"], now)
    out = {
        "payroll_summary": tables["payroll_summary"].unionByName(new_rows),
        "payroll_logs": tables["payroll_logs"].unionByName(logs),
        "new_payroll": new_rows,
        "rejects": rejects,
    }
    if out_dir is not None:
        write_tables({"payroll_summary": out["payroll_summary"], "payroll_logs": out["payroll_logs"]}, out_dir)
        write_table(rejects, f"{out_dir}/rejects", "payroll_run")
    return out


def payroll_rerun_period(tables, period: pay.PayPeriod, now: dt.datetime, out_dir: str | None = None) -> DataFrame:
    """Cancel the period's stored payroll (logs kept, one DELETE log each) and store a fresh run."""
    removed, kept = ch.purge_rows(tables["payroll_summary"], ch.period_predicate(period.month, period.year))
    logs = tables["payroll_logs"]
    delete_logs = dv.delete_logs(removed, logs, now)
    after_purge = tables.with_tables(payroll_summary=kept, payroll_logs=logs.unionByName(delete_logs))
    calc = pay.payroll_calculation(after_purge, period)
    rows = pay.payroll_rows(calc, period, now)
    if out_dir is not None:
        after_purge = after_purge.with_tables(payroll_logs=checkpointed(after_purge["payroll_logs"]))
        stored = checkpointed(stored_payroll(rows, tables))
        new_logs = dv.insert_logs(stored, after_purge["payroll_logs"], now)
        write_tables({"payroll_summary": kept.unionByName(stored),
                      "payroll_logs": after_purge["payroll_logs"].unionByName(new_logs)}, out_dir)
    return rows


# ---------------------------------------------------------------- month end and the whole feed

def apply_hr_requests(tables, out_dir: str | None = None) -> DataFrame:
    """The whole feed applied to all tables in request order; returns each request's outcome."""
    if out_dir is None:
        return judge_requests(tables).select("request_seq", "op", "outcome")
    judged, left = apply_requests(tables)
    outcomes = judged.select("request_seq", "op", "outcome")
    write_tables({n: left.get(n, tables[n]) for n in STORED_TABLES} | {"users": left["users"]}, out_dir)
    write_table(outcomes.where(~F.col("outcome").isin("ACCEPTED", "SKIPPED")), f"{out_dir}/rejects", "hr_requests")
    return outcomes


def requests_for_month(tables, period: pay.PayPeriod) -> DataFrame:
    """Attendance and ledger requests that concern the month, whenever they were received.

    A request names its month, its entry date, or a row that is stored or posted by the feed, which then has the month.
    """
    requests = tables["hr_requests"]
    in_month = lambda year, month: (F.col(year) == period.year) & (F.col(month) == period.month)
    records = tables["attendance_records"].where(in_month("record_year", "record_month")).select("attendance_id")
    entries = tables["employee_allowances"].where(period.contains("payment_date")).select(F.col("emp_allowance_id").alias("allowance_id"))
    posted = requests.where((F.col("op") == "POST_ALLOWANCE") & period.contains("entry_date")).select("allowance_id")
    return reduce(DataFrame.unionByName, [
        requests.where((F.col("op") == "UPSERT_ATTENDANCE") & in_month("period_year", "period_month")),
        requests.where(F.col("op").isin("POST_ALLOWANCE", "POST_DEDUCTION") & period.contains("entry_date")),
        requests.where(F.col("op") == "CORRECT_ATTENDANCE").join(records, "attendance_id", "left_semi"),
        requests.where(F.col("op") == "DELETE_ALLOWANCE").join(entries.unionByName(posted), "allowance_id", "left_semi"),
    ])


def month_end_close(tables, period: pay.PayPeriod, now: dt.datetime, out_dir: str | None = None) -> DataFrame:
    """Apply the month's attendance and ledger requests, run and store payroll, audit and report it."""
    month_tables = tables.with_tables(hr_requests=requests_for_month(tables, period))
    outcomes, changed = apply_requests(month_tables, with_logs=False)
    after = month_tables.with_tables(**{n: checkpointed(changed[n]) for n in ("attendance_records", "employee_allowances", "employee_deductions")})
    stored = store_payroll_run(after, period, now, out_dir)
    if out_dir is not None:
        write_tables({n: after[n] for n in ("attendance_records", "employee_allowances", "employee_deductions")}, out_dir)
        rejects = outcomes.select("request_seq", "op", "outcome").where(~F.col("outcome").isin("ACCEPTED", "SKIPPED"))
        write_table(rejects, f"{out_dir}/rejects", "month_requests")
    new_rows = stored["new_payroll"]
    return rep.monthly_payroll_report(new_rows, after["employees"], period)

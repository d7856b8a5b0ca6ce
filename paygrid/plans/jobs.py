"""Jobs over a folder of payroll tables.

Each job takes a Spark session and the folder that holds the tables (one
Parquet file or directory per table), reads what it needs with the declared
schemas and returns the job's result as a lazy DataFrame. Parameters default
to the December 2025 close that the change feed belongs to; pass others to run
another period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.operators import changes as ch
from paygrid.operators import contract_history as hist
from paygrid.operators import dedupe as dd
from paygrid.operators import derived as dv
from paygrid.operators import exports as ex
from paygrid.operators import feed as fd
from paygrid.operators import inserts as ins
from paygrid.operators import migrate as mg
from paygrid.operators import quality as qa
from paygrid.operators import reports as rep
from paygrid.operators import retro as rt
from paygrid.operators.feed import distinct_requests
from paygrid.operators import payroll as pay
from paygrid.sources.schemas import STORED_TABLES, primary_key
from paygrid.sources.tables import Tables, load_tables as _load_tables

CLOSE_MONTH = 12
CLOSE_YEAR = 2025
RUN_AT = dt.datetime(2026, 1, 2, 10, 0, 0)
REPORT_MONTH = 11
REPORT_YEAR = 2025


def _period(month: int, year: int) -> pay.PayPeriod:
    return pay.PayPeriod(month, year)


# ---------------------------------------------------------------- payroll

def payroll_run(spark: SparkSession, tables_dir: str, month: int = CLOSE_MONTH, year: int = CLOSE_YEAR,
                now: dt.datetime = RUN_AT, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Gross-to-net pay of every employee of every tenant for the month, as PAID rows.

    With ``out_dir`` the rows are stored there with new payroll ids, one INSERT
    log each, and the rejected employees. A strict run with a reject fails
    before anything is stored.
    """
    p = _period(month, year)
    if out_dir is not None or strict:
        from paygrid.plans.apply import store_payroll_run
        stored = store_payroll_run(Tables(spark, tables_dir), p, now, out_dir, strict)["new_payroll"]
        return stored.select(F.col("fk_employee_id").alias("employee_id"), F.col("fk_company_id").alias("company_id"), "period_month",
                             "period_year", "gross_salary", "total_tax", "net_salary", "payment_status", "payment_date")
    return pay.payroll_rows(pay.payroll_calculation(Tables(spark, tables_dir), p), p, now)


def payroll_run_rejects(spark: SparkSession, tables_dir: str, month: int = CLOSE_MONTH,
                        year: int = CLOSE_YEAR) -> DataFrame:
    """Employees the month's run cannot pay, each with the first reason that applies."""
    return pay.payroll_rejects(pay.payroll_calculation(Tables(spark, tables_dir), _period(month, year)))


def payslip_detail(spark: SparkSession, tables_dir: str, month: int = CLOSE_MONTH, year: int = CLOSE_YEAR) -> DataFrame:
    """Every intermediate figure of each paid employee's pay, unrounded."""
    return pay.payslip_detail(pay.payroll_calculation(Tables(spark, tables_dir), _period(month, year)))


def net_pay(spark: SparkSession, tables_dir: str, month: int = CLOSE_MONTH, year: int = CLOSE_YEAR) -> DataFrame:
    """Net pay with deductions, exact and rounded, for each paid employee."""
    return pay.net_pay(pay.payroll_calculation(Tables(spark, tables_dir), _period(month, year)))


def base_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's name and the base pay of their job title."""
    t = Tables(spark, tables_dir)
    return pay.base_salary(t["employees"], t["job_titles"])


def contract_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active contract per employee applied to base pay."""
    t = Tables(spark, tables_dir)
    return pay.contract_salary(t["employees"], t["job_titles"], t["employee_contracts"])


def _gross(t: Tables, month: int, year: int) -> DataFrame:
    return pay.gross_pay(t["employees"], t["job_titles"], t["employee_contracts"],
                         t["employee_allowances"], t["pay_rules"], _period(month, year))


def gross_pay(spark: SparkSession, tables_dir: str, month: int = CLOSE_MONTH, year: int = CLOSE_YEAR) -> DataFrame:
    """Taxable and exempt allowances of the month and gross per employee."""
    return pay.gross_output(_gross(Tables(spark, tables_dir), month, year))


def tax_bracket(spark: SparkSession, tables_dir: str, month: int = CLOSE_MONTH, year: int = CLOSE_YEAR) -> DataFrame:
    """The tax bracket holding each employee's monthly gross."""
    t = Tables(spark, tables_dir)
    return pay.tax_bracket_output(_gross(t, month, year), t["pay_rules"], _period(month, year))


def income_tax(spark: SparkSession, tables_dir: str, month: int = CLOSE_MONTH, year: int = CLOSE_YEAR) -> DataFrame:
    """Flat income tax on each employee's whole gross."""
    t = Tables(spark, tables_dir)
    return pay.income_tax_output(_gross(t, month, year), t["pay_rules"], _period(month, year))


def statutory_contribution(spark: SparkSession, tables_dir: str, month: int = CLOSE_MONTH,
                           year: int = CLOSE_YEAR) -> DataFrame:
    """Contribution rates in force at month end, summed and applied to gross."""
    t = Tables(spark, tables_dir)
    return pay.statutory_output(_gross(t, month, year), t["pay_rules"], _period(month, year))


# ---------------------------------------------------------------- sources

def load_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each table read with its declared schema."""
    return _load_tables(spark, tables_dir)


# ---------------------------------------------------------------- reports


def employee_report(spark: SparkSession, tables_dir: str, company_id=None, department_id=None,
                    job_title_id=None) -> DataFrame:
    """Employees with an active contract, with department, title and multiplier, sorted by name."""
    t = Tables(spark, tables_dir)
    return rep.employee_report(t["employees"], t["departments"], t["job_titles"], t["employee_contracts"],
                               company_id, department_id, job_title_id)


def employee_report_with_inactive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee report, also listing employees without an active contract."""
    t = Tables(spark, tables_dir)
    return rep.employee_report(t["employees"], t["departments"], t["job_titles"], t["employee_contracts"],
                               include_inactive=True)


def monthly_payroll_report(spark: SparkSession, tables_dir: str, month: int = REPORT_MONTH,
                           year: int = REPORT_YEAR, company_id: int | None = None, employee_id: int | None = None) -> DataFrame:
    """Stored payroll of one month with the employee's full name, for all tenants or one, all employees or one."""
    t = Tables(spark, tables_dir)
    return rep.monthly_payroll_report(t["payroll_summary"], t["employees"], _period(month, year), company_id, employee_id)


def year_end_statements(spark: SparkSession, tables_dir: str, year: int = CLOSE_YEAR) -> DataFrame:
    """Every employee's earnings, tax and net pay of the year, and the months without stored pay."""
    t = Tables(spark, tables_dir)
    return rep.year_end_statements(t["employees"], t["payroll_summary"], year)


def payroll_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When every payroll row was stored, changed and cancelled, and where audit log and stored rows disagree."""
    t = Tables(spark, tables_dir)
    return rep.payroll_history(t["payroll_summary"], t["payroll_logs"])


def contract_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when to when the multiplier and fixed extra of each active contract held, as the change feed revised them."""
    return hist.contract_history(Tables(spark, tables_dir))


def retro_pay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What employees are still owed, or owe, for paid months whose ledger the change feed altered."""
    return rt.retro_pay(Tables(spark, tables_dir))


def payroll_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored payroll rows with name and period label, by payroll id."""
    t = Tables(spark, tables_dir)
    return rep.payroll_register(t["payroll_summary"], t["employees"])


def audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit log rows with time to the second, by log id."""
    return rep.audit_trail(Tables(spark, tables_dir)["payroll_logs"])


def pay_component_breakdown(spark: SparkSession, tables_dir: str, month: int = CLOSE_MONTH,
                            year: int = CLOSE_YEAR) -> DataFrame:
    """Meal and bonus allowance totals and total deductions per employee for the month."""
    t = Tables(spark, tables_dir)
    return rep.pay_component_breakdown(t["employees"], t["employee_allowances"], t["employee_deductions"],
                                       t["pay_rules"], _period(month, year))


def attendance_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attendance rows per employee, zero when none."""
    t = Tables(spark, tables_dir)
    return rep.attendance_counts(t["employees"], t["attendance_records"])


def payroll_log_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows per stored payroll row, zero when none."""
    t = Tables(spark, tables_dir)
    return rep.payroll_log_counts(t["payroll_summary"], t["payroll_logs"])


def payroll_period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored payroll totals by tenant, year and month with subtotals."""
    return rep.payroll_period_totals(Tables(spark, tables_dir)["payroll_summary"])


# ---------------------------------------------------------------- checks


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary keys stored twice or NULL, per stored table."""
    return qa.check_primary_keys(Tables(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References that point at parent rows that do not exist."""
    return qa.check_foreign_keys(Tables(spark, tables_dir))


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking one of the four composite unique keys."""
    return qa.check_unique_keys(Tables(spark, tables_dir))


def check_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NOT NULL, byte length and digit violations."""
    return qa.check_columns(Tables(spark, tables_dir))


def check_delete_restrict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows that forbid deleting the employees named by delete requests."""
    t = Tables(spark, tables_dir)
    return qa.check_delete_restrict(t, t["hr_requests"])


def check_tenant_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose tenant differs from their parent's."""
    return qa.check_tenant_consistency(Tables(spark, tables_dir))


def check_active_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees with no active contract or several."""
    t = Tables(spark, tables_dir)
    return qa.check_active_contracts(t["employees"], t["employee_contracts"])


def check_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside their business domain."""
    return qa.check_domains(Tables(spark, tables_dir))


def check_tax_slabs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlaps and gaps between adjacent tax brackets."""
    return qa.check_tax_slabs(Tables(spark, tables_dir)["pay_rules"])


def reconcile_payroll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored payroll whose net disagrees with its parts by more than a cent."""
    t = Tables(spark, tables_dir)
    return qa.reconcile_payroll(t["payroll_summary"], t["employee_allowances"], t["employee_deductions"],
                                t["pay_rules"])


def effective_statutory_rates(spark: SparkSession, tables_dir: str,
                              cutoff: dt.datetime = dt.datetime(2025, 12, 31)) -> DataFrame:
    """Each tenant's effective contribution rate per name: own over global, newest over older."""
    t = Tables(spark, tables_dir)
    return qa.effective_statutory_rates(t["companies"], t["pay_rules"], cutoff)


# ---------------------------------------------------------------- duplicates


def _dedupe_tables(spark: SparkSession, tables_dir: str) -> Tables:
    t = Tables(spark, tables_dir)
    t["users"] = dd.users_from_requests(distinct_requests(t["hr_requests"]))
    return t


def _removed(t: Tables, table: str, removed: DataFrame, out_dir: str | None, now: dt.datetime) -> DataFrame:
    if out_dir is not None:
        from paygrid.plans.apply import commit_removals
        commit_removals(t, table, removed, out_dir, now)
    return removed


def _dedupe(rule: str):
    table, kind, key = dd.RULES[rule]

    def job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, now: dt.datetime = RUN_AT) -> DataFrame:
        t = _dedupe_tables(spark, tables_dir)
        return _removed(t, table, dd.removals(t, rule), out_dir, now)
    job.__name__ = rule
    job.__doc__ = f"Rows of {kind or table} repeating ({', '.join(key)}), keeping the lowest id."
    return job


dedupe_companies = _dedupe("dedupe_companies")
dedupe_users = _dedupe("dedupe_users")
dedupe_departments = _dedupe("dedupe_departments")
dedupe_job_titles = _dedupe("dedupe_job_titles")
dedupe_employees = _dedupe("dedupe_employees")
dedupe_contracts = _dedupe("dedupe_contracts")
dedupe_tax_slabs = _dedupe("dedupe_tax_slabs")
dedupe_statutory_parameters = _dedupe("dedupe_statutory_parameters")
dedupe_allowance_types = _dedupe("dedupe_allowance_types")
dedupe_deduction_types = _dedupe("dedupe_deduction_types")
dedupe_attendance = _dedupe("dedupe_attendance")
dedupe_allowances = _dedupe("dedupe_allowances")
dedupe_deductions = _dedupe("dedupe_deductions")
dedupe_payrolls = _dedupe("dedupe_payrolls")
dedupe_logs = _dedupe("dedupe_logs")


def dedupe_logs_by_second(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Log rows repeating payroll, user and action within one whole second."""
    t = Tables(spark, tables_dir)
    return _removed(t, "payroll_logs", dd.logs_by_second(t["payroll_logs"]), out_dir, RUN_AT)


def dedupe_all(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
               now: dt.datetime = RUN_AT) -> DataFrame:
    """Blocking child rows of all duplicate removals; with none, writes every table cleaned."""
    t = _dedupe_tables(spark, tables_dir)
    removed = dd.stored_removals(t)
    blockers = dd.blockers(t, removed)
    if out_dir is not None:
        from paygrid.plans.apply import commit_dedupe
        commit_dedupe(t, dd.by_rule(removed), blockers, out_dir, now)
    return blockers


def dedupe_with_reparent(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Child references repointed from removed duplicate parents to the survivors."""
    t = Tables(spark, tables_dir)
    changes = dd.reparent_changes(t)
    if out_dir is not None:
        from paygrid.plans.apply import commit_reparent
        commit_reparent(t, changes, out_dir)
    return changes


# ---------------------------------------------------------------- change feed


def ingest_hr_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The change feed validated: one row per request with valid and reason."""
    t = Tables(spark, tables_dir)
    checked = fd.validate_requests(t["hr_requests"], t["companies"])
    if out_dir is not None:
        from paygrid.plans.apply import commit_ingest
        commit_ingest(checked, out_dir)
    return fd.ingest_result(checked)


def _applied(op_fn, result_cols=None):
    def job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
        t = Tables(spark, tables_dir)
        applied = op_fn(t)
        if out_dir is not None:
            from paygrid.plans.apply import commit_applied
            commit_applied(t, applied, op_fn.__name__, out_dir)
        return applied.result if result_cols is None else applied.result.select(*result_cols)
    job.__name__ = op_fn.__name__
    job.__doc__ = op_fn.__doc__ or f"Apply the feed's {op_fn.__name__} requests."
    return job


add_companies = _applied(ins.add_companies)
add_departments = _applied(ins.add_departments)
add_job_titles = _applied(ins.add_job_titles)
add_users = _applied(ins.add_users)
add_employees = _applied(ins.add_employees)
add_contracts = _applied(ins.add_contracts)
add_payrolls = _applied(ins.add_payrolls)
post_allowances = _applied(ins.post_allowances)
post_deductions = _applied(ins.post_deductions)
reassign_employees = _applied(ch.reassign_employees)
revise_contracts = _applied(ch.revise_contracts)
correct_attendance = _applied(ch.correct_attendance)
upsert_attendance = _applied(ch.upsert_attendance)
amend_payrolls = _applied(ch.amend_payrolls)
delete_employees = _applied(ch.delete_employees)
delete_allowances = _applied(ch.delete_allowances)
delete_payrolls = _applied(ch.delete_payrolls)


def delete_employees_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit rows that deleting employees leaves, one per payroll row removed; ``delete_employees`` stores them."""
    t = Tables(spark, tables_dir)
    return dv.employee_delete_logs(ch.delete_employees(t).accepted(), t["payroll_summary"], t["payroll_logs"])


def apply_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract rows from the feed with defaults filled only for columns a request does not carry."""
    return ins.contract_defaults(Tables(spark, tables_dir))


def load_pay_rules(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each rule with its typed target table and first violation."""
    t = Tables(spark, tables_dir)
    checked = ins.load_pay_rules(t["pay_rules"], t["companies"])
    if out_dir is not None:
        from paygrid.plans.apply import commit_rules
        commit_rules(checked, out_dir)
    return checked.select("rule_id", "rule_kind", "target_table", "violation")


def purge_rows(spark: SparkSession, tables_dir: str, month: int = REPORT_MONTH, year: int = REPORT_YEAR,
               out_dir: str | None = None, now: dt.datetime = RUN_AT) -> DataFrame:
    """Stored payroll rows of one period removed plainly, logs kept."""
    t = Tables(spark, tables_dir)
    removed, kept = ch.purge_rows(t["payroll_summary"], ch.period_predicate(month, year))
    if out_dir is not None:
        from paygrid.plans.apply import commit_purge
        commit_purge(t, removed, kept, out_dir, now)
    return removed


def _with_appended(t: Tables, table: str, rows: DataFrame, layout, out_dir: str | None) -> DataFrame:
    """The rows; with out_dir, their table is also written there with them appended."""
    if out_dir is not None:
        from paygrid.plans.apply import commit_appended
        commit_appended(t, table, layout(rows), out_dir)
    return rows


def open_attendance(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """An empty attendance row for each accepted hire, in the month of the request."""
    t = Tables(spark, tables_dir)
    hires = ins.add_employees(t).accepted()
    return _with_appended(t, "attendance_records", dv.open_attendance(hires, t["attendance_records"]), dv.attendance_layout, out_dir)


def open_attendance_hire_month(spark: SparkSession, tables_dir: str, year: int = 2025, out_dir: str | None = None) -> DataFrame:
    """Backfilled empty attendance rows for the hire month of the year's hires that have none."""
    t = Tables(spark, tables_dir)
    return _with_appended(t, "attendance_records", dv.open_attendance_hire_month(t["employees"], t["attendance_records"], year), dv.attendance_layout, out_dir)


def _payroll_events(t: Tables) -> DataFrame:
    return dv.payroll_events(ins.add_payrolls(t).accepted(), ch.amend_payrolls(t).accepted(),
                             ch.delete_payrolls(t).accepted())


def audit_payroll_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One audit log row per accepted payroll insert, update or delete in the feed."""
    t = Tables(spark, tables_dir)
    return _with_appended(t, "payroll_logs", dv.audit_rows(_payroll_events(t), t["payroll_logs"]), dv.as_log_table, out_dir)


def audit_payroll_changes_by_user(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The payroll audit derivation recording the acting user of each request."""
    t = Tables(spark, tables_dir)
    return _with_appended(t, "payroll_logs", dv.audit_rows(_payroll_events(t), t["payroll_logs"], record_user=True), dv.as_log_table, out_dir)


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive ids for distinct requests continuing after the largest stored log id."""
    t = Tables(spark, tables_dir)
    return dv.request_ids(t["hr_requests"], t["payroll_logs"])


# ---------------------------------------------------------------- multi-step plans

def payroll_rerun_period(spark: SparkSession, tables_dir: str, month: int = REPORT_MONTH, year: int = REPORT_YEAR,
                         now: dt.datetime = RUN_AT, out_dir: str | None = None) -> DataFrame:
    """A stored month's payroll cancelled and computed afresh; the new rows."""
    from paygrid.plans import apply
    return apply.payroll_rerun_period(Tables(spark, tables_dir), _period(month, year), now, out_dir)


def month_end_close(spark: SparkSession, tables_dir: str, month: int = CLOSE_MONTH, year: int = CLOSE_YEAR,
                    now: dt.datetime = RUN_AT, out_dir: str | None = None) -> DataFrame:
    """The month's feed applied, payroll run, stored and audited; the stored month as a report."""
    from paygrid.plans import apply
    return apply.month_end_close(Tables(spark, tables_dir), _period(month, year), now, out_dir)


def apply_hr_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole change feed applied to all tables; each request's outcome."""
    from paygrid.plans import apply
    return apply.apply_hr_requests(Tables(spark, tables_dir), out_dir)


def migrate_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The rows of raw tables that can't be loaded because they break a constraint, each with the first one.

    With ``out_dir`` the rows that load are written there, and the others whole, with their reason, to ``quarantine``.
    """
    judged = mg.migrate_tables(Tables(spark, tables_dir))
    if out_dir is not None:
        from paygrid.plans.sinks import write_table, write_tables
        write_tables({name: rows.where("reason IS NULL") for name, rows in judged.items()}, out_dir)
        for name, rows in judged.items():
            write_table(rows.where("reason IS NOT NULL"), f"{out_dir}/quarantine", f"{name}_rejected")
    return mg.rejected_rows(judged)


def export_tenants(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each tenant's export holds, so that a customer can leave or be restored alone.

    With ``out_dir`` the exports are written to ``exports``, each table with
    one folder per tenant, and rows of no known tenant to ``quarantine``.
    """
    tables = Tables(spark, tables_dir)
    for name in STORED_TABLES if out_dir else ():
        rows = ex.tenant_rows(tables, name).repartitionByRange("tenant", primary_key(name))  # large tenants take several tasks
        rows.write.partitionBy("tenant").parquet(f"{out_dir}/exports/{name}.parquet")
        ex.unclaimed_rows(tables, name).select(*tables[name].columns).write.parquet(f"{out_dir}/quarantine/{name}.parquet")
    return ex.export_manifest(tables)

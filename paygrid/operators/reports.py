"""Employee, payroll and audit reports.

Reports join on ids only, whatever the tenant of the row they reach, and sort
with NULLs last. Ties in the sort keys are broken by the row's own key so that
the order is the same on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.functions import full_name, to_second
from paygrid.operators.joins import lookup_join
from paygrid.operators.payroll import PayPeriod, ZERO, allowance_month, deduction_totals
from paygrid.sources.schemas import ACTION_DELETE, ACTION_INSERT, ACTION_UPDATE


def _staff_with_units(employees: DataFrame, departments: DataFrame, job_titles: DataFrame) -> DataFrame:
    e = employees.select(
        F.col("fk_company_id").alias("company_id"), "employee_id", "employee_code", "national_id",
        "first_name", "last_name", "fk_department_id", "fk_job_title_id")
    d = departments.select(F.col("department_id").alias("_did"), "department_name")
    t = job_titles.select(F.col("job_title_id").alias("_tid"), "title_name")
    e = lookup_join(e, d, [("fk_department_id", "_did")], "inner")
    return lookup_join(e, t, [("fk_job_title_id", "_tid")], "inner")


REPORT_COLUMNS = ("company_id", "employee_id", "contract_id", "employee_code", "national_id", "first_name",
                  "last_name", "department_name", "title_name", "salary_multiplier")


def employee_report(employees, departments, job_titles, contracts, company_id=None, department_id=None,
                    job_title_id=None, include_inactive: bool = False, all_tenants: bool = True) -> DataFrame:
    """Employees with an active contract, one row per such contract, by tenant, first and last name.

    Optional filters narrow to one tenant, department or title. With
    ``include_inactive`` an employee without any active contract still gives
    one row, with the contract columns NULL.
    """
    if not all_tenants and company_id is None:
        raise ValueError("a tenant is required")
    e = employees
    if company_id is not None:
        e = e.where(F.col("fk_company_id") == F.lit(company_id))
    if department_id is not None:
        e = e.where(F.col("fk_department_id") == F.lit(department_id))
    if job_title_id is not None:
        e = e.where(F.col("fk_job_title_id") == F.lit(job_title_id))
    staff = _staff_with_units(e, departments, job_titles)
    active = contracts.where(F.col("is_active") == F.lit(1)).select(
        F.col("fk_employee_id").alias("_ceid"), "contract_id", "salary_multiplier")
    how = "left" if include_inactive else "inner"
    rows = staff.join(active, staff["employee_id"] == active["_ceid"], how)
    return (rows.select(*REPORT_COLUMNS)
            .orderBy(F.asc_nulls_last("company_id"), F.asc_nulls_last("first_name"),
                     F.asc_nulls_last("last_name"), F.asc_nulls_last("employee_id"),
                     F.asc_nulls_last("contract_id")))


def monthly_payroll_report(payroll_summary, employees, period: PayPeriod, company_id=None,
                           employee_id=None) -> DataFrame:
    """Stored payroll of one month with the employee's full name; tenant taken from the payroll row."""
    p = payroll_summary.where((F.col("period_month") == F.lit(period.month)) &
                              (F.col("period_year") == F.lit(period.year)))
    if company_id is not None:
        p = p.where(F.col("fk_company_id") == F.lit(company_id))
    if employee_id is not None:
        p = p.where(F.col("fk_employee_id") == F.lit(employee_id))
    e = employees.select(F.col("employee_id").alias("_eid"), "first_name", "last_name")
    rows = p.join(e, p["fk_employee_id"] == e["_eid"], "inner")
    return rows.select(
        F.col("fk_company_id").alias("company_id"), "payroll_id", full_name().alias("full_name"),
        "gross_salary", "total_tax", "net_salary", "payment_status")


def year_end_statements(employees, payroll_summary, year: int) -> DataFrame:
    """Per employee: pay stored as PAID in the year, and the months since hiring that have none.

    Of several rows for one month the one with the lowest payroll id counts.
    """
    paid = payroll_summary.where((F.col("period_year") == year) & F.col("period_month").between(1, 12)
                                 & F.col("payment_status").rlike("^(?i:paid)\\z"))
    months = paid.groupBy("fk_employee_id", "period_month").agg(F.min(F.struct("payroll_id", "gross_salary", "total_tax", "net_salary")).alias("p"))
    sums = months.groupBy(F.col("fk_employee_id").alias("employee_id")).agg(
        F.count("*").cast("int").alias("months_paid"), F.sum("p.gross_salary").alias("gross_total"), F.sum("p.total_tax").alias("tax_total"),
        F.sum("p.net_salary").alias("net_total"), F.collect_list("period_month").alias("_paid"))
    hired = F.year("hire_date")
    first = F.when(hired > year, 13).when(hired == year, F.month("hire_date")).otherwise(1)
    due = F.filter(F.array(*[F.lit(m) for m in range(1, 13)]), lambda m: m >= first)
    total = lambda name: F.coalesce(name, F.lit(0)).cast("decimal(25,2)").alias(name)
    return employees.select("employee_id", F.col("fk_company_id").alias("company_id"), "hire_date").join(sums, "employee_id", "left").select(
        "employee_id", "company_id", F.coalesce("months_paid", F.lit(0)).alias("months_paid"), total("gross_total"), total("tax_total"),
        total("net_total"), F.array_except(due, F.coalesce("_paid", F.array().cast("array<int>"))).alias("missing_months"))


def payroll_register(payroll_summary, employees, payroll_ids: DataFrame | None = None) -> DataFrame:
    """Stored payroll rows with name and a period label such as '7/2025', by payroll id."""
    p = payroll_summary
    if payroll_ids is not None:
        p = p.join(payroll_ids.select(F.col("payroll_id").alias("_pid")), p["payroll_id"] == F.col("_pid"), "left_semi")
    e = employees.select(F.col("employee_id").alias("_eid"), "first_name", "last_name")
    rows = p.join(e, p["fk_employee_id"] == e["_eid"], "inner")
    label = F.concat(F.col("period_month").cast("string"), F.lit("/"), F.col("period_year").cast("string"))
    return (rows.select(
        "payroll_id", F.col("fk_employee_id").alias("employee_id"), full_name().alias("full_name"),
        label.alias("period_label"), "gross_salary", "total_tax", "net_salary", "payment_status")
        .orderBy("payroll_id"))


def audit_trail(payroll_logs, payroll_ids: DataFrame | None = None) -> DataFrame:
    """Audit rows with their time as text to the second (fractions dropped), by log id."""
    logs = payroll_logs
    if payroll_ids is not None:
        logs = logs.join(payroll_ids.select(F.col("payroll_id").alias("_pid")),
                         logs["fk_payroll_id"] == F.col("_pid"), "left_semi")
    return (logs.select(
        "log_id", F.col("fk_payroll_id").alias("payroll_id"), F.col("fk_company_id").alias("company_id"),
        "action_type", to_second("action_timestamp").alias("action_time"))
        .orderBy("log_id"))


def pay_component_breakdown(employees, allowances, deductions, pay_rules, period: PayPeriod,
                            first_type: str = "Meal", second_type: str = "Bonus") -> DataFrame:
    """Per employee: the month's totals of two named allowance types and of all deductions."""
    a = allowance_month(allowances, pay_rules, period)
    at = a.groupBy(F.col("fk_employee_id").alias("_aeid")).agg(
        F.sum(F.when(F.col("type_name") == F.lit(first_type), F.col("amount"))).cast("decimal(17,2)").alias("meal_total"),
        F.sum(F.when(F.col("type_name") == F.lit(second_type), F.col("amount"))).cast("decimal(17,2)").alias("bonus_total"))
    d = deduction_totals(deductions, period)
    e = employees.select("employee_id", full_name().alias("full_name"))
    rows = e.join(at, e["employee_id"] == at["_aeid"], "left").join(d, e["employee_id"] == d["_deid"], "left")
    return rows.select(
        "employee_id", "full_name",
        F.coalesce("meal_total", ZERO()).alias("meal_total"),
        F.coalesce("bonus_total", ZERO()).alias("bonus_total"),
        F.coalesce("deductions", ZERO()).alias("deduction_total"))


def attendance_counts(employees, attendance) -> DataFrame:
    """Attendance rows per employee, whatever their tenant or month; 0 when none."""
    c = attendance.groupBy(F.col("fk_employee_id").alias("_eid")).agg(F.count(F.lit(1)).alias("_n"))
    e = employees.select("employee_id")
    rows = e.join(c, e["employee_id"] == c["_eid"], "left")
    return rows.select("employee_id", F.coalesce("_n", F.lit(0)).cast("long").alias("attendance_rows"))


def payroll_log_counts(payroll_summary, payroll_logs) -> DataFrame:
    """Audit rows per stored payroll row, any action or tenant; 0 when none."""
    c = payroll_logs.groupBy(F.col("fk_payroll_id").alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    p = payroll_summary.select("payroll_id")
    rows = p.join(c, p["payroll_id"] == c["_pid"], "left")
    return rows.select("payroll_id", F.coalesce("_n", F.lit(0)).cast("long").alias("log_rows"))


def payroll_period_totals(payroll_summary) -> DataFrame:
    """Stored payroll totals by tenant, year and month, with tenant-year, tenant and overall subtotals."""
    g = payroll_summary.rollup("fk_company_id", "period_year", "period_month").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("payroll_rows"),
        F.sum("gross_salary").cast("decimal(25,2)").alias("gross_total"),
        F.sum("total_tax").cast("decimal(25,2)").alias("tax_total"),
        F.sum("net_salary").cast("decimal(25,2)").alias("net_total"))
    level = (F.when(F.col("_gid") == 0, F.lit("MONTH")).when(F.col("_gid") == 1, F.lit("YEAR"))
             .when(F.col("_gid") == 3, F.lit("COMPANY")).otherwise(F.lit("ALL")))
    return g.select(level.alias("level"), F.col("fk_company_id").alias("company_id"), "period_year",
                    "period_month", "payroll_rows", "gross_total", "tax_total", "net_total")


def payroll_history(payroll_summary: DataFrame, payroll_logs: DataFrame) -> DataFrame:
    """The life of every payroll row that is stored or was logged, and where the audit log and the stored rows disagree.

    ``finding`` is NO_INSERT for a stored row that no log says was stored,
    STILL_STORED for one whose last log cancels it, and VANISHED for a missing
    one that wasn't cancelled last. Double writes of a change count once.
    """
    action = F.col("action_type")
    at = lambda a: F.when(action == a, F.col("action_timestamp"))
    lives = payroll_logs.where(F.col("fk_payroll_id").isNotNull()).groupBy(F.col("fk_payroll_id").alias("payroll_id")).agg(
        F.min(at(ACTION_INSERT)).alias("created_at"), F.max(at(ACTION_DELETE)).alias("cancelled_at"),
        F.count_distinct(F.when(action == ACTION_UPDATE, F.struct("fk_user_id", "action_timestamp"))).alias("changes"),
        F.bool_or(action == ACTION_INSERT).alias("inserted"), F.max_by(F.struct("fk_company_id", "action_type"), "log_id").alias("last"))
    stored = payroll_summary.select("payroll_id", F.col("fk_company_id").alias("tenant"), F.lit(True).alias("stored")).dropDuplicates(["payroll_id"])
    both = stored.join(lives, "payroll_id", "full").fillna({"stored": False, "inserted": False, "changes": 0})
    cancelled = F.coalesce(F.col("last.action_type") == ACTION_DELETE, F.lit(False))
    finding = (F.when(F.col("stored") & ~F.col("inserted"), "NO_INSERT").when(F.col("stored") & cancelled, "STILL_STORED")
               .when(~F.col("stored") & ~cancelled, "VANISHED"))
    return both.select("payroll_id", F.when(F.col("stored"), F.col("tenant")).otherwise(F.col("last.fk_company_id")).alias("company_id"), "stored",
                       "created_at", "changes", "cancelled_at", finding.alias("finding"))

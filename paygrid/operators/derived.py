"""Rows derived from accepted changes: opening attendance and the payroll audit trail.

A new hire opens an empty attendance row for the month of the hire request; an
insert, update or delete of payroll writes one audit row. New ids continue
after the largest stored id (not a count, so purged rows never get reused) and
rise with request_seq.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paygrid.functions import money_lit, ts_lit
from paygrid.operators.ids import assign_ids, next_id
from paygrid.sources.schemas import ACTION_DELETE, ACTION_INSERT, ACTION_UPDATE

ATTENDANCE_START = 10000
LOG_START = 1000


def open_attendance(accepted_hires: DataFrame, attendance: DataFrame) -> DataFrame:
    """One empty attendance row per accepted hire, for the month of the request."""
    rows = accepted_hires.select(
        "request_seq", "employee_id", "company_id",
        F.month("received_at").alias("record_month"), F.year("received_at").alias("record_year"),
        money_lit("0", 4, 1).alias("worked_days"), money_lit("0", 5, 1).alias("overtime_hours"))
    rows = assign_ids(rows, "request_seq", next_id(attendance, "attendance_id", ATTENDANCE_START), "attendance_id")
    return rows.select("request_seq", "attendance_id", "employee_id", "company_id", "record_month", "record_year",
                       "worked_days", "overtime_hours")


def open_attendance_hire_month(employees: DataFrame, attendance: DataFrame, year: int) -> DataFrame:
    """An empty row for the hire month of employees hired in ``year`` who have none for it."""
    e = employees.where(F.year("hire_date") == F.lit(year)).select(
        "employee_id", F.col("fk_company_id").alias("company_id"),
        F.month("hire_date").alias("record_month"), F.year("hire_date").alias("record_year"))
    have = attendance.select(F.col("fk_employee_id").alias("_e"), F.col("record_month").alias("_m"),
                             F.col("record_year").alias("_y"))
    missing = e.join(have, (e["employee_id"] == have["_e"]) & (e["record_month"] == have["_m"])
                     & (e["record_year"] == have["_y"]), "left_anti")
    missing = missing.withColumns({"worked_days": money_lit("0", 4, 1), "overtime_hours": money_lit("0", 5, 1)})
    rows = assign_ids(missing, "employee_id", next_id(attendance, "attendance_id", ATTENDANCE_START), "attendance_id")
    return rows.select("attendance_id", "employee_id", "company_id", "record_month", "record_year",
                       "worked_days", "overtime_hours")


def payroll_events(inserts: DataFrame | None, updates: DataFrame | None, deletes: DataFrame | None) -> DataFrame:
    """Accepted payroll changes as (request_seq, payroll_id, company_id, action_type, time, acting user)."""
    parts = []
    if inserts is not None:
        parts.append(inserts.select("request_seq", "payroll_id", "company_id", F.lit(ACTION_INSERT).alias("action_type"),
                                    "received_at", "acting_user_id"))
    if updates is not None:
        parts.append(updates.select("request_seq", "payroll_id", F.col("stored_company_id").alias("company_id"),
                                    F.lit(ACTION_UPDATE).alias("action_type"), "received_at", "acting_user_id"))
    if deletes is not None:
        parts.append(deletes.select("request_seq", "payroll_id", F.col("stored_company_id").alias("company_id"),
                                    F.lit(ACTION_DELETE).alias("action_type"), "received_at", "acting_user_id"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def audit_rows(events: DataFrame, payroll_logs: DataFrame, record_user: bool = False) -> DataFrame:
    """One audit row per event; the user is the acting one only when ``record_user`` is set."""
    user = F.col("acting_user_id") if record_user else F.lit(None).cast("long")
    rows = events.select("request_seq", "payroll_id", "company_id", user.alias("user_id"), "action_type",
                         F.col("received_at").alias("action_timestamp"))
    rows = assign_ids(rows, "request_seq", next_id(payroll_logs, "log_id", LOG_START), "log_id")
    return rows.select("request_seq", "log_id", "payroll_id", "company_id", "user_id", "action_type",
                       "action_timestamp")


def as_log_table(audit: DataFrame) -> DataFrame:
    """Audit rows in the payroll_logs layout."""
    return audit.select("log_id", F.col("payroll_id").alias("fk_payroll_id"), F.col("company_id").alias("fk_company_id"),
                        F.col("user_id").alias("fk_user_id"), "action_type", "action_timestamp")


def delete_logs(removed_payroll: DataFrame, payroll_logs: DataFrame, now, order_col: str = "payroll_id") -> DataFrame:
    """One DELETE audit row per removed payroll row, stamped ``now``, in payroll id order."""
    rows = removed_payroll.select(
        F.col("payroll_id").alias("fk_payroll_id"), F.col("company_id").alias("fk_company_id"),
        F.lit(None).cast("long").alias("fk_user_id"), F.lit(ACTION_DELETE).alias("action_type"),
        ts_lit(now).alias("action_timestamp"), F.col(order_col).alias("_order")).dropDuplicates(["_order"])
    rows = assign_ids(rows, "_order", next_id(payroll_logs, "log_id", LOG_START), "log_id")
    return rows.select("log_id", "fk_payroll_id", "fk_company_id", "fk_user_id", "action_type", "action_timestamp")


def employee_delete_logs(accepted: DataFrame, payroll_summary: DataFrame, payroll_logs: DataFrame) -> DataFrame:
    """One DELETE audit row per payroll row that goes with its employee, stamped with its own request's time.

    Ids rise with the request, then with the payroll row.
    """
    asked = accepted.select("request_seq", "received_at", F.col("employee_id").alias("fk_employee_id"), F.col("company_id").alias("fk_company_id"))
    gone = payroll_summary.select("payroll_id", "fk_employee_id", "fk_company_id").join(asked, ["fk_employee_id", "fk_company_id"])
    place = F.row_number().over(Window.partitionBy("request_seq").orderBy("payroll_id"))  # one employee's payroll rows
    rows = gone.select("request_seq", "payroll_id", F.col("fk_company_id").alias("company_id"), F.lit(None).cast("long").alias("user_id"),
                       F.lit(ACTION_DELETE).alias("action_type"), F.col("received_at").alias("action_timestamp"),
                       (F.col("request_seq") * F.lit(1 << 20) + place).alias("_order"))
    rows = assign_ids(rows, "_order", next_id(payroll_logs, "log_id", LOG_START), "log_id")
    return rows.select("request_seq", "log_id", "payroll_id", "company_id", "user_id", "action_type", "action_timestamp")


def insert_logs(stored_payroll: DataFrame, payroll_logs: DataFrame, now, start=None) -> DataFrame:
    """One INSERT audit row per newly stored payroll row, in payroll id order."""
    rows = stored_payroll.select(
        F.col("payroll_id").alias("fk_payroll_id"), F.col("fk_company_id"), F.lit(None).cast("long").alias("fk_user_id"),
        F.lit(ACTION_INSERT).alias("action_type"), ts_lit(now).alias("action_timestamp"))
    begin = start if start is not None else next_id(payroll_logs, "log_id", LOG_START)
    rows = assign_ids(rows, "fk_payroll_id", begin, "log_id")
    return rows.select("log_id", "fk_payroll_id", "fk_company_id", "fk_user_id", "action_type", "action_timestamp")


def request_ids(hr_requests: DataFrame, payroll_logs: DataFrame) -> DataFrame:
    """Consecutive ids for the distinct requests, after the largest stored log id, in request order."""
    seqs = hr_requests.select("request_seq").where(F.col("request_seq").isNotNull()).distinct()
    out = assign_ids(seqs, "request_seq", next_id(payroll_logs, "log_id", LOG_START), "assigned_id")
    return out.select("request_seq", "assigned_id")


def attendance_layout(rows: DataFrame) -> DataFrame:
    """Opened attendance rows with the column names of the stored table."""
    return rows.select("attendance_id", F.col("employee_id").alias("fk_employee_id"),
                       F.col("company_id").alias("fk_company_id"), "record_month", "record_year",
                       "worked_days", "overtime_hours")

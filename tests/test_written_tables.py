"""Jobs that store their results, read back from disk."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paygrid.functions import to_second, ts_lit
from paygrid.operators.payroll import PayPeriod
from paygrid.plans import jobs
from paygrid.plans.apply import month_end_close
from paygrid.sources.schemas import STORED_TABLES
from paygrid.sources.tables import SchemaMismatch, check_files, read_table
from tests.builders import d, tables, ts


def read(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def test_pay_run_is_stored_with_new_ids_logs_and_rejects(spark, sf0001, tmp_path):
    out = str(tmp_path / "run")
    rows = jobs.payroll_run(spark, sf0001, out_dir=out)
    old, new = read(spark, sf0001, "payroll_summary"), read(spark, out, "payroll_summary")
    added = new.join(old, "payroll_id", "left_anti")
    assert added.count() == rows.count() == jobs.payroll_run(spark, sf0001).count()
    assert new.count() == new.select("payroll_id").distinct().count()
    logs = read(spark, out, "payroll_logs").join(read(spark, sf0001, "payroll_logs"), "log_id", "left_anti")
    assert logs.count() == added.count() == logs.join(added, logs["fk_payroll_id"] == added["payroll_id"], "left_semi").count()
    assert logs.where(F.col("action_type").startswith("INSERT")).count() == added.count()
    assert read(spark, f"{out}/rejects", "payroll_run").count() == jobs.payroll_run_rejects(spark, sf0001).count() > 0


def test_strict_pay_run_with_rejects_stores_nothing(spark, sf0001, tmp_path):
    with pytest.raises(ValueError, match="rejected"):
        jobs.payroll_run(spark, sf0001, out_dir=str(tmp_path / "run"), strict=True)
    assert not (tmp_path / "run").exists()


def test_repeated_month_gets_ids_that_no_log_mentions(spark, sf0001, tmp_path):
    out = str(tmp_path / "again")
    jobs.payroll_rerun_period(spark, sf0001, out_dir=out)
    added = read(spark, out, "payroll_summary").join(read(spark, sf0001, "payroll_summary"), "payroll_id", "left_anti")
    before = read(spark, sf0001, "payroll_logs")
    assert added.count() > 0 and added.join(before, added["payroll_id"] == before["fk_payroll_id"], "left_semi").count() == 0


def test_cancelled_payroll_gets_log_ids_above_all_stored_ones(spark, sf0001, tmp_path):
    out = str(tmp_path / "cancelled")
    jobs.delete_payrolls(spark, sf0001, out_dir=out)
    before = read(spark, sf0001, "payroll_logs")
    new = read(spark, out, "payroll_logs").join(before, "log_id", "left_anti")
    assert new.agg(F.min("log_id")).first()[0] > before.agg(F.max("log_id")).first()[0]


def test_month_end_close_writes_what_it_changed(spark, sf0001, tmp_path):
    out = str(tmp_path / "close")
    report = jobs.month_end_close(spark, sf0001, out_dir=out)
    assert report.count() > 0
    for name in ("attendance_records", "employee_allowances", "employee_deductions", "payroll_summary", "payroll_logs"):
        assert read(spark, out, name).count() > 0
    assert read(spark, out, "employee_deductions").count() > read(spark, sf0001, "employee_deductions").count()
    assert read(spark, f"{out}/rejects", "month_requests").where("outcome = 'SKIPPED'").count() == 0


def test_reparented_tables_are_written_once_and_refer_to_kept_parents(spark, sf001, tmp_path):
    out = str(tmp_path / "merged")
    jobs.dedupe_with_reparent(spark, sf001, out_dir=out)
    kept = read(spark, out, "companies")
    gone = jobs.dedupe_companies(spark, sf001)
    assert kept.join(gone, kept["company_id"] == gone["removed_id"], "left_semi").count() == 0
    for name in ("pay_rules", "employees", "departments"):
        rows = read(spark, out, name)
        assert rows.join(gone, rows["fk_company_id"] == gone["removed_id"], "left_semi").count() == 0
    assert not (tmp_path / "merged" / "parents").exists()


def test_single_cleanups_and_derived_rows_are_written(spark, sf001, tmp_path):
    removed = jobs.dedupe_payrolls(spark, sf001, out_dir=str(tmp_path / "a")).count()
    assert read(spark, tmp_path / "a", "payroll_summary").count() == read(spark, sf001, "payroll_summary").count() - removed
    assert read(spark, tmp_path / "a", "payroll_logs").count() == read(spark, sf001, "payroll_logs").count() + removed
    opened = jobs.open_attendance(spark, sf001, out_dir=str(tmp_path / "b")).count()
    assert read(spark, tmp_path / "b", "attendance_records").count() == read(spark, sf001, "attendance_records").count() + opened
    logged = jobs.audit_payroll_changes(spark, sf001, out_dir=str(tmp_path / "c")).count()
    assert read(spark, tmp_path / "c", "payroll_logs").count() == read(spark, sf001, "payroll_logs").count() + logged


def test_times_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.range(1).select(to_second(ts_lit("2025-03-09 02:30:00.5")).alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row["t"] == "2025-03-09 02:30:00"


def test_yearly_statements_against_plain_python(spark, odd_dir):
    paid = {}
    for p in read(spark, odd_dir, "payroll_summary").orderBy("payroll_id").collect():
        if p["period_year"] == 2025 and 1 <= p["period_month"] <= 12 and (p["payment_status"] or "").upper() == "PAID":
            paid.setdefault(p["fk_employee_id"], {}).setdefault(p["period_month"], p)
    found = {r["employee_id"]: r for r in jobs.year_end_statements(spark, odd_dir).collect()}
    employees = read(spark, odd_dir, "employees").collect()
    assert len(found) == len(employees)
    for e in employees:
        months, r, hired = paid.get(e["employee_id"], {}), found[e["employee_id"]], e["hire_date"]
        first = 13 if hired.year > 2025 else hired.month if hired.year == 2025 else 1
        assert (r["months_paid"], r["net_total"]) == (len(months), sum(p["net_salary"] for p in months.values()))
        assert r["missing_months"] == [m for m in range(first, 13) if m not in months]


def test_deleted_employees_leave_one_log_for_each_payroll_row(spark, sf0001, tmp_path):
    logs = jobs.delete_employees_logs(spark, sf0001).orderBy("request_seq", "log_id").collect()
    jobs.delete_employees(spark, sf0001, out_dir=str(tmp_path / "gone"))
    removed = read(spark, sf0001, "payroll_summary").join(read(spark, tmp_path / "gone", "payroll_summary"), "payroll_id", "left_anti")
    assert {r["payroll_id"] for r in logs} == {r["payroll_id"] for r in removed.collect()} and logs
    ids = [r["log_id"] for r in logs]
    assert ids == sorted(set(ids)) and ids[0] > read(spark, sf0001, "payroll_logs").agg(F.max("log_id")).first()[0]
    left = read(spark, tmp_path / "gone", "payroll_logs")
    assert left.where(F.col("fk_payroll_id").isin([r["payroll_id"] for r in logs])).count() == len(logs)


def test_tenant_exports_hold_every_row_once_and_none_of_other_tenants(spark, odd_dir, tmp_path):
    manifest = {(r["company_id"], r["table_name"]): r["row_count"] for r in jobs.export_tenants(spark, odd_dir, out_dir=str(tmp_path)).collect()}
    for name in STORED_TABLES:
        owner = "company_id" if name == "companies" else "fk_company_id"
        exported, left = read(spark, tmp_path / "exports", name), read(spark, tmp_path / "quarantine", name)
        assert exported.where((F.col(owner) != F.col("tenant")) | F.col("tenant").isNull()).count() == 0
        assert {r["tenant"]: r["count"] for r in exported.groupBy("tenant").count().collect()} == {c: n for (c, t), n in manifest.items() if t == name and n}
        assert exported.drop("tenant").distinct().count() + left.count() == read(spark, odd_dir, name).distinct().count()


@pytest.mark.parametrize("part", [1, 2])
def test_a_part_file_with_another_type_fails_the_job(spark, odd_dir, tmp_path, part):
    path = str(tmp_path / "companies.parquet")
    companies = read(spark, odd_dir, "companies").coalesce(1)
    other = companies.withColumn("company_id", F.col("company_id").cast("int"))
    for i in (1, 2):
        (other if i == part else companies).write.mode("append").parquet(path)
    with pytest.raises(Exception, match="CANNOT_MERGE_SCHEMAS"):
        read_table(spark, str(tmp_path), "companies")


def test_a_table_is_checked_again_after_it_was_rewritten(spark, odd_dir, tmp_path):
    path, companies = str(tmp_path / "companies.parquet"), read(spark, odd_dir, "companies")
    companies.write.parquet(path)
    assert read_table(spark, str(tmp_path), "companies").count() == companies.count()
    companies.withColumn("company_id", F.col("company_id").cast("string")).write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "companies")


@pytest.mark.parametrize("change", [lambda d: d.drop("address"), lambda d: d.withColumn("address", F.lit(1))])
def test_loading_fails_when_one_part_file_differs(spark, odd_dir, tmp_path, change):
    for name in [*STORED_TABLES, "hr_requests"]:
        rows = read(spark, odd_dir, name)
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert jobs.load_tables(spark, str(tmp_path)).count() == 12
    change(read(spark, odd_dir, "companies")).write.mode("append").parquet(str(tmp_path / "companies.parquet"))
    with pytest.raises(SchemaMismatch):
        jobs.load_tables(spark, str(tmp_path))


def test_loading_fails_on_a_narrower_decimal(spark, odd_dir, tmp_path):
    rows = read(spark, odd_dir, "job_titles")
    rows.write.parquet(str(tmp_path / "job_titles.parquet"))
    rows.withColumn("min_base_salary", F.lit(1).cast("decimal(9,2)")).write.mode("append").parquet(str(tmp_path / "job_titles.parquet"))
    with pytest.raises(SchemaMismatch):
        check_files(spark, str(tmp_path / "job_titles.parquet"), "job_titles")


def test_allowances_posted_and_deleted_in_the_month_are_not_paid(spark, tmp_path):
    request = {"received_at": ts("2025-12-05"), "company_id": 1, "employee_id": 1, "allowance_id": 7}
    month = tables(
        spark, companies=[{"company_id": 1, "company_name": "One"}], job_titles=[{"job_title_id": 1, "fk_company_id": 1, "title_name": "Clerk", "min_base_salary": d("1000")}],
        employees=[{"employee_id": 1, "fk_company_id": 1, "fk_job_title_id": 1, "first_name": "Ada", "last_name": "Öz"}],
        employee_contracts=[{"contract_id": 1, "fk_employee_id": 1, "fk_company_id": 1, "salary_multiplier": d("1"), "is_active": 1}],
        pay_rules=[{"rule_id": 1, "rule_kind": "TAX_SLAB", "min_income": d("0"), "tax_rate": d("0")},
                   {"rule_id": 2, "rule_kind": "ALLOWANCE_TYPE", "fk_company_id": 1, "rule_name": "Bonus", "is_taxable": 1}],
        hr_requests=[{**request, "request_seq": 1, "op": "POST_ALLOWANCE", "type_id": 2, "amount": d("50"), "entry_date": ts("2025-12-04")},
                     {**request, "request_seq": 2, "op": "DELETE_ALLOWANCE"},
                     {**request, "request_seq": 3, "op": "POST_ALLOWANCE", "allowance_id": 8, "type_id": 2, "amount": d("5"), "entry_date": ts("2025-12-04")}])
    report = month_end_close(month, PayPeriod(12, 2025), ts("2026-01-02"))
    assert [r["gross_salary"] for r in report.collect()] == [d("1005.00")]

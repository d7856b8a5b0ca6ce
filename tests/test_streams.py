"""Streaming jobs equal their batch forms, also after a stop and restart."""

from __future__ import annotations

import os
import shutil
import tempfile
from datetime import datetime
from decimal import Decimal

import pyspark.sql.functions as F

from paygrid.plans import jobs
from paygrid.streaming import feed_streams
from paygrid.sources.schemas import TABLES
from tests.builders import frame


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _staged_copy(spark, src_dir: str, parts: int) -> tuple[str, list[str]]:
    """A folder with links to the sample tables and hr_requests split into files by request_seq."""
    root = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    for name in TABLES:
        if name != "hr_requests":
            os.symlink(os.path.join(src_dir, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    chunks = os.path.join(tempfile.mkdtemp(prefix="run-chunks-", dir="/tmp"), "feed")
    feed = spark.read.parquet(os.path.join(src_dir, "hr_requests.parquet"))
    feed.withColumn("_part", F.pmod(F.col("request_seq"), F.lit(parts))).write.partitionBy("_part").parquet(chunks)
    files = []
    for i in range(parts):
        d = os.path.join(chunks, f"_part={i}")
        files += [os.path.join(d, f) for f in sorted(os.listdir(d)) if f.endswith(".parquet")]
    os.makedirs(os.path.join(root, "hr_requests.parquet"))
    return root, files


def _release(root: str, files: list[str]) -> None:
    for i, f in enumerate(files):
        target = os.path.join(root, "hr_requests.parquet", f"part-{i:05d}.parquet")
        if not os.path.exists(target):
            shutil.copy(f, target)


def test_ingest_stream_survives_restart(spark, sf0001):
    root, files = _staged_copy(spark, sf0001, 4)
    work = tempfile.mkdtemp(prefix="run-work-", dir="/tmp")
    _release(root, files[:2])
    feed_streams.ingest_hr_requests_stream(spark, root, work)
    _release(root, files + files[:1])
    got = feed_streams.ingest_hr_requests_stream(spark, root, work)
    assert _rows(got) == _rows(jobs.ingest_hr_requests(spark, root))


def test_small_files_share_a_batch(spark, sf0001):
    root, files = _staged_copy(spark, sf0001, 6)
    _release(root, files)
    for derive, part in ((feed_streams.ingest_hr_requests_stream, "valid"), (feed_streams.audit_payroll_changes_stream, "checked")):
        work = tempfile.mkdtemp(prefix="run-work-", dir="/tmp")
        derive(spark, root, work)
        assert os.listdir(os.path.join(work, part)) == ["batch_id=0"]


def test_attendance_and_audit_streams_equal_batch_after_restart(spark, sf0001):
    root, files = _staged_copy(spark, sf0001, 3)
    for derive, batch in ((feed_streams.open_attendance_stream, jobs.open_attendance),
                          (feed_streams.audit_payroll_changes_stream, jobs.audit_payroll_changes)):
        work = tempfile.mkdtemp(prefix="run-work-", dir="/tmp")
        _release(root, files[:1])
        derive(spark, root, work)
        _release(root, files)
        got = derive(spark, root, work)
        assert _rows(got) == _rows(batch(spark, root))


def test_late_requests_take_keys_back_from_later_ones(spark):
    """Made-up requests that arrive last-first, each in its own file, with one delivered twice."""
    at = datetime(2024, 3, 5)
    hire = dict(op="ADD_EMPLOYEE", company_id=1, department_id=1, job_title_id=1, first_name="A", last_name="B", received_at=at)
    pay = dict(op="ADD_PAYROLL", company_id=1, employee_id=1, period_month=1, period_year=2024, gross_salary=Decimal(9),
               net_salary=Decimal(8), total_tax=Decimal(1), received_at=at)
    feed = [
        dict(hire, request_seq=9, employee_id=50, national_id="n1"),
        dict(pay, request_seq=19, payroll_id=70),
        dict(op="DELETE_PAYROLL", request_seq=29, payroll_id=5, company_id=1, received_at=at),
        dict(hire, request_seq=8, employee_id=51, national_id="n1"),
        dict(pay, request_seq=18, payroll_id=71),
        dict(op="DELETE_PAYROLL", request_seq=28, payroll_id=5, company_id=1, received_at=at),
        dict(hire, request_seq=7, employee_id=51, national_id="n2", last_name=None),
        dict(hire, request_seq=9, employee_id=50, national_id="n1"),
        dict(hire, request_seq=6, employee_id=52, national_id=None),
        dict(op="AMEND_PAYROLL", request_seq=30, payroll_id=5, received_at=at),
        dict(op="DELETE_PAYROLL", request_seq=27, payroll_id=5, company_id=2, received_at=at),
    ]
    stored = {
        "companies": [dict(company_id=1), dict(company_id=2)],
        "departments": [dict(department_id=1, fk_company_id=1)],
        "job_titles": [dict(job_title_id=1, fk_company_id=1)],
        "employees": [dict(employee_id=1, fk_company_id=1, national_id="n0")],
        "payroll_summary": [dict(payroll_id=5, fk_company_id=1, fk_employee_id=1, period_month=12, period_year=2023)],
    }
    root = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    for name in TABLES:
        if name != "hr_requests":
            frame(spark, name, stored.get(name, [])).write.parquet(os.path.join(root, f"{name}.parquet"))
    neighbour = os.path.join(root, "hr_requests.parquet_old")
    frame(spark, "hr_requests", [dict(hire, request_seq=1, employee_id=99)]).write.parquet(neighbour)
    work = [tempfile.mkdtemp(prefix="run-work-", dir="/tmp") for _ in range(2)]
    for part in (feed[:3], feed[3:6], feed[6:]):
        frame(spark, "hr_requests", part).coalesce(1).write.mode("append").parquet(os.path.join(root, "hr_requests.parquet"))
        hires = feed_streams.open_attendance_stream(spark, root, work[0])
        logs = feed_streams.audit_payroll_changes_stream(spark, root, work[1])
    assert [(r.request_seq, r.attendance_id) for r in hires.orderBy("request_seq").collect()] == [(6, 10000)]
    assert [r.request_seq for r in logs.orderBy("log_id").collect()] == [18, 28, 30]
    assert _rows(hires) == _rows(jobs.open_attendance(spark, root))
    assert _rows(logs) == _rows(jobs.audit_payroll_changes(spark, root))

"""Plan shape of the main jobs: no Python evaluation, no nested-loop or Cartesian joins, pushed filters."""

from __future__ import annotations

import contextlib
import io

import pytest

from paygrid.plans import jobs
from paygrid.sources.schemas import REFERENCES, TABLES

JOBS = ["payroll_run", "payroll_run_rejects", "tax_bracket", "employee_report", "pay_component_breakdown",
        "check_foreign_keys", "check_unique_keys", "reconcile_payroll", "dedupe_allowances", "delete_employees",
        "audit_payroll_changes", "add_employees", "upsert_attendance", "effective_statutory_rates"]
FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_no_slow_operators(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_period_filters_reach_the_scan(spark, sf001):
    plan = _plan(jobs.payroll_run(spark, sf001))
    assert "GreaterThanOrEqual(payment_date,2025-12-01T00:00)" in plan
    assert "EqualTo(rule_kind,TAX_SLAB)" in plan
    assert "EqualTo(period_month,12)" in plan


def test_amendments_never_sort_a_whole_payroll_id_in_one_window(spark, sf001):
    import re

    plan = _plan(jobs.amend_payrolls(spark, sf001))
    specs = re.findall(r"windowspecdefinition\(([^)]*)\)", plan)
    assert specs
    for spec in specs:
        if spec.startswith("payroll_id#"):
            assert "_chunk#" in spec, spec


FEED_JOBS = ["add_companies", "add_departments", "add_job_titles", "add_users", "add_employees", "add_contracts", "add_payrolls", "post_allowances", "post_deductions",
             "reassign_employees", "revise_contracts", "correct_attendance", "upsert_attendance", "amend_payrolls", "delete_employees", "delete_allowances", "delete_payrolls"]


def _shuffled(plan: str):
    """For every shuffle by key: the plan lines between it and the shuffles or broadcasts below it."""
    lines = [(len(line) - len(line.lstrip(" :+-")), line) for line in plan.splitlines()]
    for i, (depth, line) in enumerate(lines):
        if "Exchange hashpartitioning" not in line:
            continue
        part, skip = [], None
        for below, inner in lines[i + 1 :]:
            if below <= depth:
                break
            if skip is not None and below > skip:
                continue
            skip = below if "Exchange" in inner else None
            part.append(inner)
        yield "\n".join(part)


@pytest.mark.parametrize("name", FEED_JOBS)
def test_requests_never_shuffle_a_whole_stored_table(spark, sf001, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with tables too large to be broadcast
    try:
        plan = _plan_text(getattr(jobs, name)(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for part in _shuffled(plan):
        if "FileScan parquet" in part and "hr_requests.parquet" not in part:
            assert "BroadcastHashJoin" in part and "LeftSemi" in part, part


def _plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_dedupe_all_scans_each_child_table_once(spark, sf0001):
    plan = _plan(jobs.dedupe_all(spark, sf0001)).split("\n\n")
    scans = [part for part in plan if "Scan parquet" in part and "Location:" in part]
    read = [name for part in scans for name in TABLES if f"/{name}.parquet" in part]
    assert sorted(read) == sorted({child for child, *_ in REFERENCES})


def test_rows_are_not_joined_with_their_parents(spark, sf0001):
    """Distinct references are; a parent with a large part of all rows would bring them into one task."""
    found = jobs.check_foreign_keys(spark, sf0001)
    assert found.inputFiles() and not any("companies.parquet" in f for f in found.inputFiles())


def test_delete_check_keeps_the_feed_out_of_its_joins(spark, sf0001):
    found = jobs.check_delete_restrict(spark, sf0001)
    assert found.count() and not any("hr_requests.parquet" in f for f in found.inputFiles())

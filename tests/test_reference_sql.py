"""Every job that has reference SQL returns exactly the rows that SQL states."""

from __future__ import annotations

import pytest

from paygrid.operators.reference_sql import reference_sql
from paygrid.plans import jobs
from paygrid.streaming import feed_streams
from tests.compare import duck, rows_equal

ORDERED = {"employee_report", "employee_report_with_inactive", "payroll_register", "audit_trail"}
CASES = sorted(reference_sql())


def job(name):
    return getattr(jobs, name, None) or getattr(feed_streams, name)


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    from tests.conftest import data_root
    import os
    tables_dir = os.path.join(data_root(), folder)
    df = job(name)(spark, tables_dir)
    sql_rows = duck(tables_dir).sql(reference_sql()[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in sql_rows.columns], (df.columns, sql_rows.columns)
    ok, why = rows_equal(df.collect(), sql_rows.fetchall(), ordered=name in ORDERED)
    assert ok, f"{name} on {folder}: {why}"

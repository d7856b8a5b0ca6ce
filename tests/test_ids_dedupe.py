"""Id assignment and duplicate removal: exact results and invariants."""

from __future__ import annotations

import pyspark.sql.functions as F

from paygrid.operators import dedupe as dd
from paygrid.operators import ids
from paygrid.operators.grouping import duplicates
from tests.builders import d, tables, ts


def test_ranks_are_gap_free_and_split_independent(spark):
    keys = [3, 17, 17, 5, -4, 1 << 40, 900, 2, 5]
    want = {k: i + 1 for i, k in enumerate(sorted(set(keys)))}
    for parts in (1, 7):
        df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
        got = {r["k"]: r["rank"] for r in ids.rank_keys(df, "k").collect()}
        assert got == want


def test_prefix_sums_recurse_past_one_task(spark, monkeypatch):
    monkeypatch.setattr(ids, "SINGLE_TASK_ROWS", 10)
    df = spark.range(0, 5000).select((F.col("id") * 3).alias("k"), F.lit(2).alias("v"))
    out = ids.prefix_sums(df, "k", "v", "before", width=16)
    rows = {r["k"]: r["before"] for r in out.collect()}
    assert all(rows[3 * i] == 2 * i for i in range(5000))


def test_assign_ids_continue_after_largest_id(spark):
    stored = spark.createDataFrame([(1000,), (1500,)], "log_id long")
    df = spark.createDataFrame([(30,), (10,), (20,)], "request_seq long")
    out = ids.assign_ids(df, "request_seq", ids.next_id(stored, "log_id"), "new_id")
    assert sorted((r["request_seq"], r["new_id"]) for r in out.collect()) == [(10, 1501), (20, 1502), (30, 1503)]


def test_duplicates_keep_lowest_id_nulls_equal_copies_once(spark):
    rows = [(1, "a", None), (2, "a", None), (2, "a", None), (3, "a", "x"), (4, "b", "x"), (4, "b", "x"),
            (5, "A", None)]
    df = spark.createDataFrame(rows, "id long, k1 string, k2 string")
    got = sorted(tuple(r) for r in duplicates(df, ["k1", "k2"], "id").collect())
    assert got == [(2, 1)]
    brute = {}
    for i, a, b in set(rows):
        brute.setdefault((a, b), set()).add(i)
    expect = sorted((i, min(g)) for g in brute.values() for i in g if i != min(g))
    assert got == expect


def test_dedupe_is_idempotent_and_companies_exempt_missing_tax_numbers(spark):
    t = tables(spark, companies=[
        {"company_id": 1, "company_name": "A", "tax_number": "1"}, {"company_id": 2, "company_name": "B",
                                                                      "tax_number": "1"},
        {"company_id": 3, "company_name": "C"}, {"company_id": 4, "company_name": "D"},
        {"company_id": 5, "company_name": "E", "tax_number": ""}, {"company_id": 6, "company_name": "F",
                                                                     "tax_number": ""}])
    assert [tuple(r) for r in dd.removals(t, "dedupe_companies").collect()] == [(2, 1)]
    removed = dd.by_rule(dd.stored_removals(t | {"users": spark.createDataFrame([], "user_id long, company_id long, username string")}))
    t2 = t.with_tables(companies=dd.without(t["companies"], "company_id", removed["dedupe_companies"]))
    assert dd.removals(t2, "dedupe_companies").count() == 0


def test_blockers_stop_dedupe_of_used_parent(spark):
    t = tables(spark,
               companies=[{"company_id": 1, "company_name": "A"}],
               departments=[{"department_id": 10, "fk_company_id": 1, "department_name": "Sales"},
                            {"department_id": 11, "fk_company_id": 1, "department_name": "Sales"},
                            {"department_id": 12, "fk_company_id": 1, "department_name": "Sales "}],
               employees=[{"employee_id": 100, "fk_company_id": 1, "fk_department_id": 11, "fk_job_title_id": 1,
                           "first_name": "A", "last_name": "B", "hire_date": ts("2025-01-01 00:00:00")}])
    t["users"] = spark.createDataFrame([], "user_id long, company_id long, username string")
    removed = dd.stored_removals(t)
    got = [tuple(r) for r in dd.blockers(t, removed).collect()]
    assert got == [("departments", 11, "employees", 100)]
    changes = [tuple(r) for r in dd.reparent_changes(t).collect()]
    assert changes == [("employees", "fk_department_id", 100, 11, 10)]


def test_references_of_one_row_to_several_removed_parents(spark):
    hired = dict(fk_company_id=1, fk_job_title_id=21, first_name="A", last_name="B", hire_date=ts("2025-01-01 00:00:00"))
    t = tables(spark,
               companies=[{"company_id": 1, "tax_number": "t"}, {"company_id": 2, "tax_number": "t"}],
               departments=[{"department_id": 10, "fk_company_id": 1, "department_name": "Sales"},
                            {"department_id": 11, "fk_company_id": 1, "department_name": "Sales"}],
               job_titles=[{"job_title_id": 20, "fk_company_id": 1, "title_name": "Clerk"},
                           {"job_title_id": 21, "fk_company_id": 1, "title_name": "Clerk"},
                           {"job_title_id": 11, "fk_company_id": 2, "title_name": "Clerk"}],
               employees=[dict(hired, employee_id=100, fk_department_id=11, national_id="n"),
                          dict(hired, employee_id=101, fk_department_id=11, national_id="n"),
                          dict(hired, employee_id=102, fk_department_id=None, national_id="m")] * 2)
    t["users"] = spark.createDataFrame([], "user_id long, company_id long, username string")
    got = sorted(tuple(r) for r in dd.blockers(t, dd.stored_removals(t)).collect())
    assert got == [("companies", 2, "job_titles", 11), ("departments", 11, "employees", 100),
                   ("job_titles", 21, "employees", 100), ("job_titles", 21, "employees", 102)]
    changes = {tuple(r) for r in dd.reparent_changes(t).collect()}
    assert changes == {("job_titles", "fk_company_id", 11, 2, 1)} | {
        ("employees", "fk_job_title_id", e, 21, 20) for e in (100, 101, 102)} | {
        ("employees", "fk_department_id", e, 11, 10) for e in (100, 101)}


def test_logs_by_second_truncates(spark):
    t = tables(spark, payroll_logs=[
        {"log_id": 1, "fk_payroll_id": 7, "fk_company_id": 1, "action_type": "X",
         "action_timestamp": ts("2025-01-01 10:00:00.100000")},
        {"log_id": 2, "fk_payroll_id": 7, "fk_company_id": 1, "action_type": "X",
         "action_timestamp": ts("2025-01-01 10:00:00.900000")},
        {"log_id": 3, "fk_payroll_id": 7, "fk_company_id": 1, "action_type": "X",
         "action_timestamp": ts("2025-01-01 10:00:01.000000")}])
    assert [tuple(r) for r in dd.logs_by_second(t["payroll_logs"]).collect()] == [(2, 1)]
    assert dd.removals(t, "dedupe_logs").count() == 0
    assert d("1") == 1

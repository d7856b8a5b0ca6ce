"""Change-feed operations on small hand-built tables."""

from __future__ import annotations

from paygrid.operators import changes as ch
from paygrid.operators import derived as dv
from paygrid.operators import inserts as ins
from paygrid.operators.feed import validate_requests
from tests.builders import d, tables, ts

T0 = "2025-12-01 08:00:00"


def req(seq, op, **kw):
    return {"request_seq": seq, "op": op, "received_at": ts(kw.pop("at", T0)), **kw}


BASE = dict(
    companies=[{"company_id": 1, "company_name": "A"}, {"company_id": 2, "company_name": "B"}],
    departments=[{"department_id": 10, "fk_company_id": 1, "department_name": "Sales"},
                 {"department_id": 20, "fk_company_id": 2, "department_name": "Ops"}],
    job_titles=[{"job_title_id": 30, "fk_company_id": 1, "title_name": "Rep", "min_base_salary": d("1000")}],
    employees=[{"employee_id": 100, "fk_company_id": 1, "fk_department_id": 10, "fk_job_title_id": 30,
                "national_id": "11111111111", "first_name": "Ada", "last_name": "Lo", "hire_date": ts(T0)}],
)


def outcomes(applied):
    return {r["request_seq"]: r["outcome"] for r in applied.result.collect()}


def test_add_employees_each_key_ranked_on_its_own(spark):
    # A, B, C: B reuses A's id, C reuses B's national id; both B and C are rejected.
    feed = [req(1, "ADD_EMPLOYEE", company_id=1, employee_id=200, department_id=10, job_title_id=30,
                national_id="22222222222", first_name="A", last_name="A"),
            req(2, "ADD_EMPLOYEE", company_id=1, employee_id=200, department_id=10, job_title_id=30,
                national_id="33333333333", first_name="B", last_name="B"),
            req(3, "ADD_EMPLOYEE", company_id=1, employee_id=201, department_id=10, job_title_id=30,
                national_id="33333333333", first_name="C", last_name="C"),
            req(3, "ADD_EMPLOYEE", company_id=1, employee_id=201, department_id=10, job_title_id=30,
                national_id="33333333333", first_name="C", last_name="C"),
            req(4, "ADD_EMPLOYEE", company_id=1, employee_id=202, department_id=10, job_title_id=30,
                national_id="11111111111", first_name="D", last_name="D"),
            req(5, "ADD_EMPLOYEE", company_id=1, employee_id=203, department_id=10, job_title_id=30,
                first_name="", last_name="E"),
            req(6, "ADD_EMPLOYEE", company_id=1, employee_id=204, department_id=10, job_title_id=31,
                first_name="F", last_name="F")]
    t = tables(spark, hr_requests=feed, **BASE)
    applied = ins.add_employees(t)
    assert outcomes(applied) == {1: "ACCEPTED", 2: "DUPLICATE_KEY", 3: "DUPLICATE_NATIONAL_ID",
                                 4: "DUPLICATE_NATIONAL_ID", 5: "NULL_VALUE", 6: "UNKNOWN_PARENT"}
    opened = dv.open_attendance(applied.accepted(), t["attendance_records"]).collect()
    assert [(r["employee_id"], r["attendance_id"], r["record_month"]) for r in opened] == [(200, 10000, 12)]


def test_two_byte_names_count_bytes(spark):
    # 26 two-byte letters: 52 bytes, over the 50-byte limit.
    feed = [req(1, "ADD_EMPLOYEE", company_id=1, employee_id=300, department_id=10, job_title_id=30,
                first_name="ş" * 26, last_name="X")]
    t = tables(spark, hr_requests=feed, **BASE)
    assert outcomes(ins.add_employees(t)) == {1: "TOO_LONG"}


def test_reassign_last_update_wins_and_tenant_guard(spark):
    feed = [req(1, "REASSIGN_EMPLOYEE", company_id=1, employee_id=100, department_id=20, job_title_id=30),
            req(2, "REASSIGN_EMPLOYEE", company_id=1, employee_id=100, department_id=10, job_title_id=30),
            req(3, "REASSIGN_EMPLOYEE", company_id=2, employee_id=100, department_id=20, job_title_id=30)]
    t = tables(spark, hr_requests=feed, **BASE)
    applied = ch.reassign_employees(t)
    assert outcomes(applied) == {1: "ACCEPTED", 2: "ACCEPTED", 3: "-20001"}
    emp = applied.tables["employees"].collect()[0]
    assert emp["fk_department_id"] == 10


def test_second_delete_is_rejected_and_cascade_counts(spark):
    rows = dict(BASE)
    rows["employee_contracts"] = [{"contract_id": 1, "fk_employee_id": 100, "fk_company_id": 1,
                                   "contract_start_date": ts(T0), "is_active": 1}]
    rows["payroll_summary"] = [{"payroll_id": 7, "fk_employee_id": 100, "fk_company_id": 1, "period_month": 11,
                                "period_year": 2025, "gross_salary": d("1"), "net_salary": d("1"),
                                "total_tax": d("0")}]
    rows["payroll_logs"] = [{"log_id": 1, "fk_payroll_id": 7, "fk_company_id": 1, "action_type": "X"},
                            {"log_id": 2, "fk_payroll_id": 7, "fk_company_id": 2, "action_type": "X"}]
    feed = [req(1, "DELETE_EMPLOYEE", company_id=2, employee_id=100),
            req(2, "DELETE_EMPLOYEE", company_id=1, employee_id=100),
            req(3, "DELETE_EMPLOYEE", company_id=1, employee_id=100)]
    t = tables(spark, hr_requests=feed, **rows)
    applied = ch.delete_employees(t)
    res = {r["request_seq"]: r for r in applied.result.collect()}
    assert {k: v["outcome"] for k, v in res.items()} == {1: "-20004", 2: "ACCEPTED", 3: "-20004"}
    assert (res[2]["removed_contracts"], res[2]["removed_payrolls"], res[2]["removed_logs"]) == (1, 1, 2)
    assert applied.tables["employees"].count() == 0
    assert applied.tables["payroll_logs"].count() == 0


def test_child_in_other_tenant_blocks_delete(spark):
    rows = dict(BASE)
    rows["attendance_records"] = [{"attendance_id": 5, "fk_employee_id": 100, "fk_company_id": 2,
                                   "record_month": 1, "record_year": 2025}]
    t = tables(spark, hr_requests=[req(1, "DELETE_EMPLOYEE", company_id=1, employee_id=100)], **rows)
    applied = ch.delete_employees(t)
    assert outcomes(applied) == {1: "CHILD_EXISTS"}
    assert applied.tables["employees"].count() == 1


def test_amend_keeps_unchanged_figures_and_delete_payroll_leaves_one_log(spark):
    rows = dict(BASE)
    rows["payroll_summary"] = [{"payroll_id": 7, "fk_employee_id": 100, "fk_company_id": 1, "period_month": 11,
                                "period_year": 2025, "gross_salary": d("120000"), "net_salary": d("95000"),
                                "total_tax": d("25000"), "payment_status": "PAID"}]
    rows["payroll_logs"] = [{"log_id": 1000, "fk_payroll_id": 7, "fk_company_id": 1, "action_type": "INSERT"},
                            {"log_id": 1001, "fk_payroll_id": 7, "fk_company_id": 1, "action_type": "UPDATE"}]
    feed = [req(1, "AMEND_PAYROLL", company_id=1, payroll_id=7, net_salary=d("100000")),
            req(2, "AMEND_PAYROLL", company_id=1, payroll_id=7),
            req(3, "AMEND_PAYROLL", company_id=1, payroll_id=8),
            req(4, "DELETE_PAYROLL", company_id=1, payroll_id=7),
            req(5, "DELETE_PAYROLL", company_id=1, payroll_id=7)]
    t = tables(spark, hr_requests=feed, **rows)
    amended = ch.amend_payrolls(t)
    res = {r["request_seq"]: r for r in amended.result.collect()}
    assert res[1]["net_salary"] == d("100000.00") and res[1]["gross_salary"] == d("120000.00")
    assert res[2]["outcome"] == "ACCEPTED" and res[2]["net_salary"] == d("100000.00")
    assert res[3]["outcome"] == "NOT_FOUND" and res[3]["net_salary"] is None
    deleted = ch.delete_payrolls(t)
    assert outcomes(deleted) == {4: "ACCEPTED", 5: "-20006"}
    events = dv.payroll_events(None, amended.accepted(), deleted.accepted())
    logs = dv.audit_rows(events, t["payroll_logs"]).orderBy("log_id").collect()
    assert [(r["log_id"], r["action_type"][:6]) for r in logs] == [(1002, "UPDATE"), (1003, "UPDATE"),
                                                                  (1004, "DELETE")]
    remaining = deleted.tables["payroll_logs"].unionByName(dv.as_log_table(
        dv.audit_rows(dv.payroll_events(None, None, deleted.accepted()), deleted.tables["payroll_logs"])))
    assert [r["action_type"][:6] for r in remaining.collect()] == ["DELETE"]


def test_upsert_updates_or_inserts_and_is_idempotent(spark):
    rows = dict(BASE)
    rows["attendance_records"] = [{"attendance_id": 50, "fk_employee_id": 100, "fk_company_id": 1,
                                   "record_month": 12, "record_year": 2025, "worked_days": d("1")}]
    feed = [req(1, "UPSERT_ATTENDANCE", company_id=1, employee_id=100, period_month=12, period_year=2025,
                worked_days=d("20"), overtime_hours=d("2")),
            req(2, "UPSERT_ATTENDANCE", employee_id=100, period_month=11, period_year=2025, worked_days=d("5")),
            req(3, "UPSERT_ATTENDANCE", company_id=1, employee_id=100, period_month=11, period_year=2025,
                worked_days=d("21")),
            req(4, "UPSERT_ATTENDANCE", employee_id=100, period_month=11, period_year=2025, worked_days=d("22")),
            req(5, "UPSERT_ATTENDANCE", company_id=1, employee_id=999, period_month=11, period_year=2025)]
    t = tables(spark, hr_requests=feed, **rows)
    applied = ch.upsert_attendance(t)
    res = {(r["record_month"]): r for r in applied.result.collect()}
    assert res[12]["inserted"] is False and res[12]["matched_rows"] == 1 and res[12]["worked_days"] == d("20.0")
    assert res[11]["inserted"] is True and res[11]["worked_days"] == d("22.0")
    assert outcomes_of(applied) == {1: "ACCEPTED", 2: "NULL_TENANT", 3: "ACCEPTED", 4: "ACCEPTED",
                                    5: "UNKNOWN_PARENT"}
    after = applied.tables["attendance_records"]
    assert after.count() == 2
    again = ch.upsert_attendance(tables(spark, hr_requests=feed, **{**rows, "attendance_records": [
        r.asDict() for r in after.collect()]}))
    assert again.tables["attendance_records"].count() == 2


def outcomes_of(applied):
    return {r["request_seq"]: r["outcome"] for r in applied.checked.collect()}


def test_validation_reasons(spark):
    feed = [req(1, "FIRE_EMPLOYEE", company_id=1), req(2, "ADD_USER", user_id=5),
            req(3, "ADD_USER", company_id=9, user_id=5), req(4, "ADD_COMPANY", company_id=9),
            req(5, "UPSERT_ATTENDANCE", company_id=1, employee_id=100, period_month=12),
            req(6, "add_user", company_id=1, user_id=5)]
    t = tables(spark, hr_requests=feed, **BASE)
    got = {r["request_seq"]: r["reason"] for r in validate_requests(t["hr_requests"], t["companies"]).collect()}
    assert got == {1: "UNKNOWN_OP", 2: "MISSING_TENANT", 3: "UNKNOWN_TENANT", 4: None, 5: "MISSING_ARGUMENT",
                   6: "UNKNOWN_OP"}


def test_running_last_matches_a_row_by_row_scan(spark):
    import random

    from pyspark.sql import functions as F

    rng = random.Random(7)
    rows = []
    for seq in rng.sample(range(1, 400), 150):
        key = rng.choice([1, 1, 1, 2, 3, None])
        value = rng.choice([None, None, rng.randint(0, 50)])
        rows.append((seq, key, value, rng.random() < 0.8))
    df = spark.createDataFrame(rows, "seq long, k long, v long, ok boolean")
    got = {r["seq"]: r["_run_v"] for r in
           ch.running_last(df, "k", "seq", ["v"], F.col("ok"), chunk_bits=3).collect()}
    want, last = {}, {}
    for seq, key, value, ok in sorted(rows):
        if ok and value is not None:
            last[key] = value
        want[seq] = last.get(key)
    assert got == want

"""The feed in strict request order: outcomes and final tables against a plain replay."""

from __future__ import annotations

import copy
import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from paygrid.operators import replay as rp
from paygrid.operators.joins import cut_to_keys, left_by_keys
from paygrid.operators.replay import apply_requests
from paygrid.sources.schemas import STORED_TABLES, TABLES
from paygrid.sources.tables import Tables
from tests.builders import frame
from tests.plain_replay import replay

IDS = {"payroll_logs": "log_id", "attendance_records": "attendance_id"}


def number(value):
    return value.normalize() if isinstance(value, Decimal) else Decimal(value) if type(value) is int else value


def check(spark, rows: dict[str, list[dict]], tables) -> dict[int, str]:
    """Compare outcomes and every table; new log and attendance ids only have to be new and to rise."""
    stored = {t: max((r[c] for r in rows.get(t, []) if r.get(c) is not None), default=0) for t, c in IDS.items()}
    plain = {t: [{c: r.get(c) for c in tables[t].columns} for r in copy.deepcopy(rows.get(t, []))] for t in TABLES}
    expected = replay(plain)
    judged, left = apply_requests(tables)
    found = {r["request_seq"]: r["outcome"] for r in judged.collect()}
    assert {s: (found[s], o) for s, o in expected.items() if found[s] != o} == {} and len(found) == len(expected)
    for name in [*STORED_TABLES, "users"]:
        if name not in left:
            continue
        columns, rows_left = left[name].columns, [r.asDict() for r in left[name].collect()]
        if name in IDS:
            new = [r for r in rows_left if r[IDS[name]] > stored[name]]
            assert len({r[IDS[name]] for r in new}) == len(new)
            if name == "payroll_logs":  # ids rise in the order of the plain replay, but for rows of one request
                assert [r["action_type"] for r in sorted(new, key=lambda r: r["log_id"])] == [r["action_type"] for r in plain[name] if r["log_id"] is None]
            for r in new:
                r[IDS[name]] = None
        key = lambda r: tuple(number(r.get(c)) for c in columns)
        assert Counter(map(key, rows_left)) == Counter(map(key, plain[name])), name
    return found


def test_sample_feed(spark, sf0001):
    tables = Tables(spark, sf0001)
    found = check(spark, {t: [r.asDict() for r in tables[t].collect()] for t in TABLES}, tables)
    assert len(set(found.values())) > 5


def test_random_requests_on_few_ids(spark):
    """Ids are used again and again, so most requests depend on several earlier ones."""
    chance = random.Random(5)
    day, few = dt.datetime(2025, 12, 1), lambda n: chance.choice([None, *range(1, n)] if chance.random() < 0.1 else list(range(1, n)))
    ops = ["ADD_COMPANY", "ADD_DEPARTMENT", "ADD_JOB_TITLE", "ADD_USER", *["ADD_EMPLOYEE"] * 5, *["DELETE_EMPLOYEE"] * 4, "ADD_CONTRACT", "REVISE_CONTRACT", "REASSIGN_EMPLOYEE",
           *["ADD_PAYROLL", "AMEND_PAYROLL", "DELETE_PAYROLL"] * 3, "CORRECT_ATTENDANCE", "UPSERT_ATTENDANCE", "POST_ALLOWANCE", "DELETE_ALLOWANCE", "POST_DEDUCTION", "NO_SUCH_OP", None]
    requests = [{
        "request_seq": seq, "received_at": day + dt.timedelta(hours=chance.randrange(900)), "op": chance.choice(ops), "company_id": few(3), "employee_id": few(4),
        "department_id": few(2), "job_title_id": few(2), "contract_id": few(30), "attendance_id": few(4), "payroll_id": few(5), "allowance_id": few(5), "deduction_id": few(9),
        "user_id": few(4), "type_id": few(3), "name_text": chance.choice(["Ay", "", None, "Ş" * 60]), "first_name": "Ada", "last_name": "Öz", "national_id": chance.choice(["1", "2", "3", "", None]),
        "amount": Decimal(chance.randrange(-1, 9)), "salary_multiplier": Decimal(chance.randrange(9)), "period_month": few(3), "period_year": 2025,
        "worked_days": Decimal(seq % 31), "overtime_hours": Decimal(1), "gross_salary": chance.choice([None, Decimal(seq)]), "net_salary": Decimal(seq), "total_tax": Decimal(1),
        "payment_status": chance.choice([None, "PAID"]), "entry_date": day} for seq in range(1, 130)]
    rows = {
        "hr_requests": [*requests, *requests[:20]],
        "companies": [{"company_id": i, "company_name": "Both"} for i in (1, 2)],
        "departments": [{"department_id": 1, "fk_company_id": 1}],
        "job_titles": [{"job_title_id": 1, "fk_company_id": 1}],
        "pay_rules": [{"rule_id": 1, "rule_kind": "ALLOWANCE_TYPE"}, {"rule_id": 2, "rule_kind": "DEDUCTION_TYPE"}],
        "employees": [{"employee_id": 1, "fk_company_id": 1, "national_id": "1"}],
        "attendance_records": [{"attendance_id": i, "fk_employee_id": 1, "fk_company_id": 1, "record_month": 1, "record_year": 2025} for i in (1, 2)],
        "payroll_summary": [{"payroll_id": 4, "fk_employee_id": 1, "fk_company_id": 1, "period_month": 1, "period_year": 2025}],
        "payroll_logs": [{"log_id": 5, "fk_payroll_id": 4, "fk_company_id": t, "action_type": "INSERT"} for t in (1, 2)],
    }
    tables = Tables(spark, "/nonexistent", verify=False, **{t: frame(spark, t, rows.get(t, [])) for t in TABLES})
    found = check(spark, rows, tables)
    assert {"UNKNOWN_OP", "DUPLICATE_KEY", "NOT_FOUND", "-20004", "-20006"} <= set(found.values())


def test_many_requested_keys_still_cut_a_table(spark):
    """Two million requested keys leave few rows with other keys, and none of the requested rows is lost."""
    stored, asked = spark.range(-20_000, 20_000).toDF("key"), spark.range(2_000_000).toDF("asked")
    left = cut_to_keys(stored, "key", asked, "asked")
    assert left.where("key >= 0").count() == 20_000
    assert left.count() < 22_000
    assert left.count() + left_by_keys(stored, "key", asked, "asked").count() == 40_000


def test_passes_rewrite_verdicts_and_not_whole_requests(spark, sf0001, monkeypatch):
    """However many passes outcomes take, the requests' texts and figures are written once."""
    written, save = [], rp.saved
    monkeypatch.setattr(rp, "saved", lambda rows, job: written.append((job, rows.columns)) or save(rows, job))
    rp.judge_requests(Tables(spark, sf0001))
    assert [job for job, columns in written if "name_text" in columns] == ["requests"]
    assert len([job for job, _ in written if job == "verdicts"]) > 2

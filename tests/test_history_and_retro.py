"""Contract history and retro pay against the feed applied one request after another in plain Python."""

from __future__ import annotations

import calendar
import copy
import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from paygrid.operators.contract_history import contract_history
from paygrid.operators.retro import LEDGER_OPS, retro_pay
from paygrid.sources.schemas import TABLES
from paygrid.sources.tables import Tables
from tests.builders import d, tables, ts
from tests.plain_replay import apply, replay


def rows_of(source) -> dict[str, list[dict]]:
    return {t: [r.asDict() for r in source[t].collect()] for t in TABLES}


def plain_history(rows: dict[str, list[dict]]) -> tuple[set, set]:
    """The rows of the history, and the active contracts that the feed leaves."""
    active = lambda: {c["contract_id"]: dict(c) for c in rows["employee_contracts"] if c["is_active"] == 1}
    terms = lambda c: (c["fk_employee_id"], c["salary_multiplier"], c["additional_fixed_salary"])
    rows["users"] = []
    events = defaultdict(list)
    for i, c in active().items():
        events[i].append((-1, c["contract_start_date"], terms(c)))
    for r in sorted({r["request_seq"]: r for r in rows["hr_requests"]}.values(), key=lambda r: r["request_seq"]):
        before = active() if r["op"] in ("ADD_CONTRACT", "REVISE_CONTRACT", "DELETE_EMPLOYEE") else {}
        if apply(rows, r) != "ACCEPTED" or r["op"] not in ("ADD_CONTRACT", "REVISE_CONTRACT", "DELETE_EMPLOYEE"):
            continue
        after = active()
        for i in before.keys() | after.keys():
            c = after.get(i) or before[i]
            concerned = i not in before or i not in after or r["op"] == "REVISE_CONTRACT" and (c["fk_employee_id"], c["fk_company_id"]) == (r["employee_id"], r["company_id"])
            if concerned:
                events[i].append((r["request_seq"], max(r["received_at"], c["contract_start_date"]), terms(c) if i in after else None))
    spans = set()
    for i, of_contract in events.items():
        moments = sorted({at for _, at, _ in of_contract})
        holding = [max((e for e in of_contract if e[1] <= m), key=lambda e: e[0]) for m in moments]
        changes = [k for k in range(len(moments)) if k == 0 or holding[k][0] != holding[k - 1][0]]
        for k, following in zip(changes, [*changes[1:], None]):
            seq, _, held = holding[k]
            if held:
                spans.add((i, held[0], seq if seq >= 0 else None, *held[1:], moments[k], moments[following] if following else None))
    return spans, {(i, *terms(c)) for i, c in active().items()}


def check_history(source) -> set:
    expected, left = plain_history(rows_of(source))
    found = [tuple(r) for r in contract_history(source).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    return expected, left


def test_history_of_the_sample_feed(spark, sf0001):
    expected, _ = check_history(Tables(spark, sf0001))
    assert any(r[-1] for r in expected)


def test_late_revisions_and_a_contract_id_used_again(spark):
    """Made-up requests: one is received before an earlier one, one before the contract starts, and a rehire takes the old contract's id."""
    request = lambda seq, op, day, **given: {"request_seq": seq, "op": op, "received_at": ts(f"2025-12-{day:02}"), "company_id": 1, "employee_id": 1} | given
    revise = lambda seq, day, by: request(seq, "REVISE_CONTRACT", day, salary_multiplier=d(by), amount=d("5.00"))
    hire = {"department_id": 1, "job_title_id": 1, "first_name": "Ada", "last_name": "Öz", "national_id": "1"}
    source = tables(
        spark, companies=[{"company_id": 1, "company_name": "A"}], departments=[{"department_id": 1, "fk_company_id": 1}], job_titles=[{"job_title_id": 1, "fk_company_id": 1}],
        employees=[{"employee_id": i, "fk_company_id": 1, "national_id": str(i)} for i in (1, 2)],
        employee_contracts=[{"contract_id": i, "fk_employee_id": e, "fk_company_id": 1, "is_active": a, "salary_multiplier": d("1.0000"), "contract_start_date": ts(f"2025-12-{s:02}")}
                            for i, e, a, s in [(1, 1, 1, 3), (2, 1, 1, 9), (3, 1, 0, 1), (4, 2, 1, 1)]],
        hr_requests=[revise(1, 8, "1.1"), revise(2, 5, "1.2"), revise(3, 5, "1.2"), revise(4, 10, "1.4"), request(5, "DELETE_EMPLOYEE", 12), revise(6, 13, "9"),
                     request(7, "ADD_EMPLOYEE", 14, **hire), request(8, "ADD_CONTRACT", 11, contract_id=1, salary_multiplier=d("2.0000")), revise(9, 20, "2.5"), revise(10, 20, "2.6")])
    expected, left = check_history(source)
    assert {(r[0], *r[1:2], *r[3:5]) for r in expected if r[-1] is None} == left
    assert {r[2] for r in expected if r[0] == 1} == {None, 3, 4, 8, 10}


def plain_pay(rows, employee: dict, year: int, month: int):
    """Gross, tax and net of an employee's month in cents, or why there is none."""
    e, tenant = employee["employee_id"], employee["fk_company_id"]
    title = [t for t in rows["job_titles"] if t["job_title_id"] == employee["fk_job_title_id"]]
    contracts = sorted((c for c in rows["employee_contracts"] if c["fk_employee_id"] == e and c["is_active"] == 1), key=lambda c: c["contract_id"])
    if not title or title[0]["min_base_salary"] is None or not contracts or contracts[0]["salary_multiplier"] is None:
        return "NO_JOB_TITLE" if not title else "NO_BASE_SALARY" if title[0]["min_base_salary"] is None else "NO_ACTIVE_CONTRACT" if not contracts else "NO_MULTIPLIER"
    of_month = lambda table, date, key: {r[key]: r for r in rows[table] if r["fk_employee_id"] == e and (r[date].year, r[date].month) == (year, month)}.values()
    taxable = {r["rule_id"] for r in rows["pay_rules"] if r["rule_kind"] == "ALLOWANCE_TYPE" and r["is_taxable"] == 1}
    allowances = of_month("employee_allowances", "payment_date", "emp_allowance_id")
    gross = title[0]["min_base_salary"] * contracts[0]["salary_multiplier"] + (contracts[0]["additional_fixed_salary"] or 0)
    gross += sum(a["amount"] for a in allowances if a["fk_allowance_type_id"] in taxable)
    slabs = [(r["fk_company_id"] is None, r["rule_id"], r["tax_rate"]) for r in rows["pay_rules"] if r["rule_kind"] == "TAX_SLAB" and r["fk_company_id"] in (tenant, None)
             and r["min_income"] <= gross <= (r["max_income"] if r["max_income"] is not None else Decimal(99_999_999_999))]
    if not slabs:
        return "NO_TAX_BRACKET"
    month_end = dt.datetime(year, month, calendar.monthrange(year, month)[1])
    rate = sum(r["rate"] for r in rows["pay_rules"] if r["rule_kind"] == "STATUTORY_RATE" and r["fk_company_id"] in (tenant, None) and r["effective_date"] <= month_end)
    tax = gross * min(slabs)[2] / 100 + gross * rate
    net = gross - tax - sum(x["amount"] for x in of_month("employee_deductions", "deduction_date", "emp_deduction_id"))
    net += sum(a["amount"] for a in allowances if a["fk_allowance_type_id"] not in taxable)
    return [x.quantize(Decimal("0.01"), ROUND_HALF_UP) for x in (gross, tax, net)]


def check_retro(source) -> set:
    before = rows_of(source)
    before["hr_requests"] = [r for r in before["hr_requests"] if r["op"] in LEDGER_OPS]
    after = copy.deepcopy(before)
    outcomes = replay(after)
    dates = {r["allowance_id"]: (r["employee_id"], r["entry_date"]) for r in before["hr_requests"] if outcomes[r["request_seq"]] == "ACCEPTED" and r["op"] == "POST_ALLOWANCE"}
    dates = {r["emp_allowance_id"]: (r["fk_employee_id"], r["payment_date"]) for r in before["employee_allowances"]} | dates
    concerned = {dates[r["allowance_id"]] if r["op"] == "DELETE_ALLOWANCE" else (r["employee_id"], r["entry_date"])
                 for r in before["hr_requests"] if outcomes[r["request_seq"]] == "ACCEPTED"}
    concerned |= {(r["fk_employee_id"], r["payment_date"]) for r in before["employee_allowances"] if r not in after["employee_allowances"]}
    paid = {(p["fk_employee_id"], p["period_year"], p["period_month"]) for p in before["payroll_summary"]}
    staff = {e["employee_id"]: e for e in before["employees"]}
    expected = set()
    for e, year, month in {(e, at.year, at.month) for e, at in concerned} & paid:
        if e in staff:
            old, new = (plain_pay(rows, staff[e], year, month) for rows in (before, after))
            reason = next((x for x in (old, new) if isinstance(x, str)), None)
            changes = [None] * 3 if reason else [b - a for a, b in zip(old, new)]
            expected.add((e, staff[e]["fk_company_id"], month, year, *changes, reason))
    found = [tuple(r) for r in retro_pay(source).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    return expected


def test_retro_pay_of_the_sample_feed(spark, sf0001):
    assert any(r[4] for r in check_retro(Tables(spark, sf0001)))


def test_entry_posted_and_deleted_again_changes_nothing(spark):
    """Made-up ledger requests on employees of whom one has no bracket for the raised gross."""
    request = lambda seq, op, e, entry, day="2025-11-05", amount="10.00": {
        "request_seq": seq, "op": op, "received_at": ts("2025-12-09"), "company_id": 1, "employee_id": e, "allowance_id": entry, "deduction_id": entry,
        "type_id": 5 if op == "POST_DEDUCTION" else 4, "amount": d(amount), "entry_date": ts(day)}
    rule = lambda i, kind, **given: {"rule_id": i, "rule_kind": kind} | given
    source = tables(
        spark, companies=[{"company_id": 1, "company_name": "A"}], job_titles=[{"job_title_id": 1, "fk_company_id": 1, "min_base_salary": d("100.00")}],
        employees=[{"employee_id": i, "fk_company_id": 1, "fk_job_title_id": 1} for i in range(1, 6)],
        employee_contracts=[{"contract_id": i, "fk_employee_id": i, "fk_company_id": 1, "is_active": 1, "salary_multiplier": d("1.0000")} for i in range(1, 6)],
        pay_rules=[rule(1, "TAX_SLAB", min_income=d("0.00"), max_income=d("500.00"), tax_rate=d("10.00")), rule(2, "STATUTORY_RATE", rate=d("0.0100"), effective_date=ts("2025-11-30")),
                   rule(3, "STATUTORY_RATE", fk_company_id=1, rate=d("0.0200"), effective_date=ts("2025-10-31")), rule(4, "ALLOWANCE_TYPE", fk_company_id=1, is_taxable=1),
                   rule(5, "DEDUCTION_TYPE", fk_company_id=1)],
        employee_allowances=[{"emp_allowance_id": 1, "fk_employee_id": 4, "fk_company_id": 1, "fk_allowance_type_id": 4, "amount": d("7.00"), "payment_date": ts("2025-10-31T23:59:59")}] * 2,
        payroll_summary=[{"payroll_id": 10 * i + m, "fk_employee_id": i, "fk_company_id": 1, "period_month": m, "period_year": 2025} for i in range(1, 5) for m in (10, 11)],
        hr_requests=[request(1, "POST_ALLOWANCE", 1, 20), request(2, "DELETE_ALLOWANCE", None, 20), request(3, "POST_ALLOWANCE", 2, 20), request(4, "POST_DEDUCTION", 2, 21),
                     request(5, "POST_ALLOWANCE", 3, 22, amount="900.00"), request(6, "DELETE_ALLOWANCE", None, 1), request(7, "POST_ALLOWANCE", 4, 1, "2025-10-01", "8.00"),
                     request(8, "POST_ALLOWANCE", 5, 23), request(9, "POST_ALLOWANCE", 1, 24, "2025-12-01")])
    found = {(r[0], r[2]): r[4:] for r in check_retro(source)}
    assert found == {(1, 11): (0, 0, 0, None), (2, 11): (d("10.00"), d("1.30"), d("-1.30"), None), (3, 11): (None, None, None, "NO_TAX_BRACKET"),
                     (4, 10): (d("1.00"), d("0.12"), d("0.88"), None)}


def test_tables_with_nulls_and_repeated_rows(spark, odd_dir):
    source = Tables(spark, odd_dir)
    check_history(source)
    check_retro(source)

"""Pay calculation on small hand-built tables with known results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from paygrid.operators import payroll as pay
from tests.builders import d, tables, ts

MAY = pay.PayPeriod(5, 2026)
NOW = ts("2026-05-20 12:00:00")

# Brackets and rates of a worked example: 0-70,000 at 15%, 70,001-150,000 at 20%,
# 150,001-370,000 at 27%, from 370,001 at 35%; contributions 0.14 and 0.01.
RULES = [
    {"rule_id": 6001, "rule_kind": "TAX_SLAB", "min_income": d("0"), "max_income": d("70000"), "tax_rate": d("15")},
    {"rule_id": 6002, "rule_kind": "TAX_SLAB", "min_income": d("70001"), "max_income": d("150000"), "tax_rate": d("20")},
    {"rule_id": 6003, "rule_kind": "TAX_SLAB", "min_income": d("150001"), "max_income": d("370000"), "tax_rate": d("27")},
    {"rule_id": 6004, "rule_kind": "TAX_SLAB", "min_income": d("370001"), "tax_rate": d("35")},
    {"rule_id": 5001, "rule_kind": "STATUTORY_RATE", "rule_name": "SGK", "rate": d("0.14"),
     "effective_date": ts("2026-01-01 00:00:00")},
    {"rule_id": 5002, "rule_kind": "STATUTORY_RATE", "rule_name": "ISSIZLIK", "rate": d("0.01"),
     "effective_date": ts("2026-01-01 00:00:00")},
    {"rule_id": 1001, "rule_kind": "ALLOWANCE_TYPE", "fk_company_id": 1, "rule_name": "Meal", "is_taxable": 0},
    {"rule_id": 1002, "rule_kind": "ALLOWANCE_TYPE", "fk_company_id": 1, "rule_name": "Bonus", "is_taxable": 1},
    {"rule_id": 2001, "rule_kind": "DEDUCTION_TYPE", "fk_company_id": 1, "rule_name": "Garnishment"},
]


def _employee(eid, title, company=1):
    return {"employee_id": eid, "fk_company_id": company, "fk_department_id": 100, "fk_job_title_id": title,
            "first_name": f"P{eid}", "last_name": f"S{eid}", "hire_date": ts("2025-01-01 00:00:00")}


def _contract(cid, eid, mult, active=1, fixed=None, company=1):
    return {"contract_id": cid, "fk_employee_id": eid, "fk_company_id": company, "salary_multiplier": d(mult),
            "additional_fixed_salary": fixed, "contract_start_date": ts("2025-01-01 00:00:00"), "is_active": active}


def _allow(aid, eid, type_id, amount, when="2026-05-15 00:00:00"):
    return {"emp_allowance_id": aid, "fk_employee_id": eid, "fk_company_id": 1, "fk_allowance_type_id": type_id,
            "amount": d(amount), "payment_date": ts(when)}


def _deduct(did, eid, amount, when="2026-05-15 00:00:00"):
    return {"emp_deduction_id": did, "fk_employee_id": eid, "fk_company_id": 1, "fk_deduction_type_id": 2001,
            "amount": d(amount), "deduction_date": ts(when)}


def _titles():
    return [{"job_title_id": 201, "fk_company_id": 1, "title_name": "Engineer", "min_base_salary": d("85000")},
            {"job_title_id": 202, "fk_company_id": 1, "title_name": "Senior", "min_base_salary": d("120000")},
            {"job_title_id": 203, "fk_company_id": 1, "title_name": "Clerk", "min_base_salary": d("40000")}]


def _by_employee(df, col):
    return {r["employee_id"]: r[col] for r in df.collect()}


def test_worked_example_nets(spark):
    t = tables(spark,
               employees=[_employee(301, 201), _employee(305, 202), _employee(310, 203)],
               job_titles=_titles(),
               employee_contracts=[_contract(401, 301, "1.2"), _contract(405, 305, "1.0"), _contract(410, 310, "1.2")],
               employee_allowances=[_allow(8001, 301, 1001, "3000"), _allow(8002, 301, 1002, "8000"),
                                    _allow(8003, 305, 1001, "3000"), _allow(8004, 305, 1002, "10000"),
                                    _allow(8005, 310, 1001, "2500"), _allow(8006, 310, 1002, "2000")],
               employee_deductions=[_deduct(9001, 301, "2000"), _deduct(9002, 310, "500")],
               pay_rules=RULES)
    rows = pay.payroll_rows(pay.payroll_calculation(t, MAY), MAY, NOW)
    assert _by_employee(rows, "net_salary") == {301: d("72500.00"), 305: d("87500.00"), 310: d("37000.00")}
    assert _by_employee(rows, "gross_salary") == {301: d("110000.00"), 305: d("130000.00"), 310: d("50000.00")}
    assert _by_employee(rows, "total_tax") == {301: d("38500.00"), 305: d("45500.00"), 310: d("15000.00")}


@pytest.mark.parametrize("base,net,reason", [
    ("70000", Decimal("49000.00"), None),
    ("70001", Decimal("45500.65"), None),
    ("70000.50", None, "NO_TAX_BRACKET"),
])
def test_flat_rate_and_bracket_gap(spark, base, net, reason):
    t = tables(spark, employees=[_employee(1, 201)],
               job_titles=[{"job_title_id": 201, "fk_company_id": 1, "title_name": "X", "min_base_salary": d(base)}],
               employee_contracts=[_contract(11, 1, "1")], pay_rules=RULES)
    calc = pay.payroll_calculation(t, MAY).collect()[0]
    assert calc["reason"] == reason
    if net is not None:
        assert pay.payroll_rows(pay.payroll_calculation(t, MAY), MAY, NOW).collect()[0]["net_salary"] == net


def test_rounding_each_figure_on_its_own(spark):
    # gross 100.05 at 15% + 15%: tax 30.015 -> 30.02, net 70.035 -> 70.04; they add to 100.06
    t = tables(spark, employees=[_employee(1, 201)],
               job_titles=[{"job_title_id": 201, "fk_company_id": 1, "title_name": "X", "min_base_salary": d("100.05")}],
               employee_contracts=[_contract(11, 1, "1")], pay_rules=RULES)
    r = pay.payroll_rows(pay.payroll_calculation(t, MAY), MAY, NOW).collect()[0]
    assert (r["gross_salary"], r["total_tax"], r["net_salary"]) == (d("100.05"), d("30.02"), d("70.04"))


def test_rejects_in_order_and_every_employee_once(spark):
    emps = [_employee(1, 201), _employee(2, 999), _employee(3, 204), _employee(4, 201), _employee(5, 201),
            _employee(6, 201)]
    titles = _titles() + [{"job_title_id": 204, "fk_company_id": 1, "title_name": "NoPay"}]
    contracts = [_contract(11, 1, "1"), _contract(12, 2, "1"), _contract(13, 3, "1"), _contract(14, 4, "1", active=5),
                 {"contract_id": 15, "fk_employee_id": 5, "fk_company_id": 1, "is_active": 1,
                  "contract_start_date": ts("2025-01-01 00:00:00")},
                 _contract(16, 6, "1")]
    paid = [{"payroll_id": 1, "fk_employee_id": 6, "fk_company_id": 1, "period_month": 5, "period_year": 2026,
             "gross_salary": d("1"), "net_salary": d("1"), "total_tax": d("0")}]
    t = tables(spark, employees=emps, job_titles=titles, employee_contracts=contracts, pay_rules=RULES,
               payroll_summary=paid)
    calc = pay.payroll_calculation(t, MAY)
    rej = {r["employee_id"]: r["reason"] for r in pay.payroll_rejects(calc).collect()}
    assert rej == {2: "NO_JOB_TITLE", 3: "NO_BASE_SALARY", 4: "NO_ACTIVE_CONTRACT", 5: "NO_MULTIPLIER",
                   6: "ALREADY_PAID"}
    paid_ids = {r["employee_id"] for r in pay.payroll_rows(calc, MAY, NOW).collect()}
    assert paid_ids == {1}


def test_tenant_bracket_lower_contract_rate_cutoff_and_copies(spark):
    rules = RULES + [
        {"rule_id": 7001, "rule_kind": "TAX_SLAB", "fk_company_id": 1, "min_income": d("0"),
         "max_income": d("200000"), "tax_rate": d("10")},
        {"rule_id": 5003, "rule_kind": "STATUTORY_RATE", "rule_name": "SGK", "rate": d("0.10"),
         "effective_date": ts("2026-05-31 00:00:00")},
        {"rule_id": 5004, "rule_kind": "STATUTORY_RATE", "rule_name": "SGK", "rate": d("0.50"),
         "effective_date": ts("2026-05-31 09:00:00")},
    ]
    t = tables(spark, employees=[_employee(1, 201)], job_titles=_titles(),
               employee_contracts=[_contract(12, 1, "2.0"), _contract(11, 1, "1.0")],
               employee_allowances=[_allow(1, 1, 1002, "1000"), _allow(1, 1, 1002, "1000"),
                                    _allow(2, 1, 1002, "500", when="2026-06-01 00:00:00")],
               pay_rules=rules)
    r = pay.payslip_detail(pay.payroll_calculation(t, MAY)).collect()[0]
    assert r["salary_multiplier"] == d("1.0000")
    assert r["taxable_allowances"] == d("1000.00")
    assert r["tax_rate"] == d("10.00")
    assert r["statutory_rate"] == d("0.2500")
    assert r["gross"] == d("86000")

"""The change feed applied one request after another in plain Python, to compare with."""

from __future__ import annotations

CHILDREN = ("employee_contracts", "attendance_records", "employee_allowances", "employee_deductions", "payroll_summary")
NEW_IDS = {"ADD_COMPANY": ("companies", "company_id", "company_id"), "ADD_DEPARTMENT": ("departments", "department_id", "department_id"),
           "ADD_JOB_TITLE": ("job_titles", "job_title_id", "job_title_id"), "ADD_USER": ("users", "user_id", "user_id"),
           "ADD_EMPLOYEE": ("employees", "employee_id", "employee_id"), "ADD_CONTRACT": ("employee_contracts", "contract_id", "contract_id"),
           "ADD_PAYROLL": ("payroll_summary", "payroll_id", "payroll_id"), "POST_ALLOWANCE": ("employee_allowances", "emp_allowance_id", "allowance_id"),
           "POST_DEDUCTION": ("employee_deductions", "emp_deduction_id", "deduction_id")}


def replay(tables: dict[str, list[dict]]) -> dict[int, str]:
    """Outcome by request_seq; ``tables`` are changed in place. Rows with ids assigned by the job have None as id."""
    tables["users"] = []
    outcomes = {}
    for r in sorted({r["request_seq"]: r for r in tables["hr_requests"]}.values(), key=lambda r: r["request_seq"]):
        outcomes[r["request_seq"]] = apply(tables, r)
    return outcomes


def apply(tables, r) -> str:
    op, c, e = r["op"], r["company_id"], r["employee_id"]
    having = lambda table, **values: [x for x in tables[table] if all(v is not None and x[k] == v for k, v in values.items())]
    long = lambda value, n: value is not None and len(value.encode()) > n
    log = lambda payroll, tenant, action: tables["payroll_logs"].append({"log_id": None, "fk_payroll_id": payroll, "fk_company_id": tenant, "fk_user_id": None,
                                                                        "action_type": action, "action_timestamp": r["received_at"]})
    tenant, employee = having("companies", company_id=c), having("employees", employee_id=e)
    text = r["name_text"]
    if op in NEW_IDS:
        table, column, argument = NEW_IDS[op]
        if r[argument] is None:
            return "MISSING_KEY"
        if having(table, **{column: r[argument]}):
            return "DUPLICATE_KEY"
        add = lambda **row: tables[table].append({column: r[argument], **row})
    if op == "ADD_COMPANY":
        if not text:
            return "NULL_VALUE"
        if long(text, 150) or long(r["email"], 100):
            return "TOO_LONG"
        add(company_name=text, contact_email=r["email"] or None)
    elif op in ("ADD_DEPARTMENT", "ADD_JOB_TITLE", "ADD_USER"):
        if c is None or not text:
            return "NULL_VALUE"
        if long(text, 50 if op == "ADD_USER" else 100) or op == "ADD_USER" and (long(r["email"], 100) or long(r["role"], 30)):
            return "TOO_LONG"
        if not tenant:
            return "UNKNOWN_PARENT"
        add(**{"ADD_DEPARTMENT": {"fk_company_id": c, "department_name": text}, "ADD_JOB_TITLE": {"fk_company_id": c, "title_name": text, "min_base_salary": r["amount"]},
               "ADD_USER": {"company_id": c, "username": text, "password_hash": "HASHED_PWD", "email": r["email"], "role": r["role"]}}[op])
    elif op == "ADD_EMPLOYEE":
        if None in (c, r["department_id"], r["job_title_id"]) or not r["first_name"] or not r["last_name"]:
            return "NULL_VALUE"
        if long(r["first_name"], 50) or long(r["last_name"], 50) or long(r["national_id"], 11):
            return "TOO_LONG"
        if not tenant or not having("departments", department_id=r["department_id"]) or not having("job_titles", job_title_id=r["job_title_id"]):
            return "UNKNOWN_PARENT"
        if any(x["fk_company_id"] == c and (x["national_id"] or "") == (r["national_id"] or "") for x in tables["employees"]):
            return "DUPLICATE_NATIONAL_ID"
        add(fk_company_id=c, fk_department_id=r["department_id"], fk_job_title_id=r["job_title_id"], employee_code=f"EMP{e}", national_id=r["national_id"],
            first_name=r["first_name"], last_name=r["last_name"], children_count=0, hire_date=r["received_at"])
        tables["attendance_records"].append({"attendance_id": None, "fk_employee_id": e, "fk_company_id": c, "record_month": r["received_at"].month,
                                             "record_year": r["received_at"].year, "worked_days": 0, "overtime_hours": 0})
    elif op == "ADD_CONTRACT":
        if None in (e, c):
            return "NULL_VALUE"
        if not employee or not tenant:
            return "UNKNOWN_PARENT"
        add(fk_employee_id=e, fk_company_id=c, salary_multiplier=r["salary_multiplier"], additional_fixed_salary=0, contract_start_date=r["received_at"], is_active=1)
    elif op == "ADD_PAYROLL":
        if None in (e, c, *(r[k] for k in ("period_month", "period_year", "gross_salary", "net_salary", "total_tax"))):
            return "NULL_VALUE"
        if long(r["payment_status"], 30):
            return "TOO_LONG"
        if not employee or not tenant:
            return "UNKNOWN_PARENT"
        if having("payroll_summary", fk_employee_id=e, period_month=r["period_month"], period_year=r["period_year"]):
            return "DUPLICATE_PERIOD"
        add(fk_employee_id=e, fk_company_id=c, payment_date=r["received_at"],
            **{k: r[k] for k in ("period_month", "period_year", "gross_salary", "net_salary", "total_tax", "payment_status")})
        log(r["payroll_id"], c, "INSERT - YENI BORDRO HESAPLANDI")
    elif op in ("POST_ALLOWANCE", "POST_DEDUCTION"):
        if None in (e, c, r["type_id"], r["amount"], r["entry_date"]):
            return "NULL_VALUE"
        if op == "POST_DEDUCTION" and r["amount"] <= 0:
            return "SKIPPED"
        kind = "ALLOWANCE" if op == "POST_ALLOWANCE" else "DEDUCTION"
        if not employee or not tenant or not having("pay_rules", rule_id=r["type_id"], rule_kind=f"{kind}_TYPE"):
            return "UNKNOWN_PARENT"
        add(fk_employee_id=e, fk_company_id=c, amount=r["amount"],
            **{f"fk_{kind.lower()}_type_id": r["type_id"], "payment_date" if kind == "ALLOWANCE" else "deduction_date": r["entry_date"]})
    elif op == "REASSIGN_EMPLOYEE":
        found = having("employees", employee_id=e, fk_company_id=c)
        if not found:
            return "-20001"
        if r["department_id"] is None or r["job_title_id"] is None:
            return "NULL_VALUE"
        if not having("departments", department_id=r["department_id"]) or not having("job_titles", job_title_id=r["job_title_id"]):
            return "UNKNOWN_PARENT"
        for x in found:
            x.update(fk_department_id=r["department_id"], fk_job_title_id=r["job_title_id"])
    elif op == "REVISE_CONTRACT":
        found = having("employee_contracts", fk_employee_id=e, fk_company_id=c, is_active=1)
        for x in found:
            x.update(salary_multiplier=r["salary_multiplier"], additional_fixed_salary=r["amount"])
        return "ACCEPTED" if found else "-20002"
    elif op == "CORRECT_ATTENDANCE":
        found = having("attendance_records", attendance_id=r["attendance_id"], fk_employee_id=e, fk_company_id=c)
        for x in found:
            x.update(worked_days=r["worked_days"], overtime_hours=r["overtime_hours"])
        return "ACCEPTED" if found else "-20003"
    elif op == "UPSERT_ATTENDANCE":
        key = {"fk_employee_id": e, "record_month": r["period_month"], "record_year": r["period_year"]}
        found = having("attendance_records", **key)
        if None in key.values() or c is None and not found:
            return "NULL_VALUE"
        if not employee:
            return "UNKNOWN_PARENT"
        if not found:
            found = [{"attendance_id": None, "fk_company_id": c, **key}]
            tables["attendance_records"] += found
        for x in found:
            x.update(worked_days=r["worked_days"], overtime_hours=r["overtime_hours"])
    elif op == "AMEND_PAYROLL":
        found = having("payroll_summary", payroll_id=r["payroll_id"])
        for x in found:
            x.update({k: r[k] for k in ("gross_salary", "net_salary", "total_tax", "payment_status") if r[k] is not None})
        if not found:
            return "NOT_FOUND"
        log(r["payroll_id"], found[0]["fk_company_id"], "UPDATE - BORDRO RAKAMLARI DEGISTIRILDI")
    elif op == "DELETE_EMPLOYEE":
        if not having("employees", employee_id=e, fk_company_id=c):
            return "-20004"
        if any(x["fk_company_id"] not in (c, None) for t in CHILDREN for x in having(t, fk_employee_id=e)):
            return "CHILD_EXISTS"
        paid = {x["payroll_id"] for x in having("payroll_summary", fk_employee_id=e, fk_company_id=c)}
        for t, column in [("employees", "employee_id"), *((t, "fk_employee_id") for t in CHILDREN)]:
            tables[t] = [x for x in tables[t] if (x[column], x["fk_company_id"]) != (e, c)]
        tables["payroll_logs"] = [x for x in tables["payroll_logs"] if x["fk_payroll_id"] not in paid]
        for p in sorted(paid):
            log(p, c, "DELETE - BORDRO IPTAL EDILDI")
    elif op == "DELETE_ALLOWANCE":
        found = having("employee_allowances", emp_allowance_id=r["allowance_id"], fk_company_id=c)
        tables["employee_allowances"] = [x for x in tables["employee_allowances"] if x not in found] if found else tables["employee_allowances"]
        return "ACCEPTED" if found else "-20005"
    elif op == "DELETE_PAYROLL":
        found = having("payroll_summary", payroll_id=r["payroll_id"], fk_company_id=c)
        if not found:
            return "-20006"
        tables["payroll_summary"] = [x for x in tables["payroll_summary"] if x not in found]
        tables["payroll_logs"] = [x for x in tables["payroll_logs"] if (x["fk_payroll_id"], x["fk_company_id"]) != (r["payroll_id"], c)]
        log(r["payroll_id"], c, "DELETE - BORDRO IPTAL EDILDI")
    else:
        return "UNKNOWN_OP"
    return "ACCEPTED"

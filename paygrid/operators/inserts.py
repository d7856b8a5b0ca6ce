"""Inserts requested by the change feed, each checked like the payroll schema would.

Every operation returns one row per distinct request with its outcome: ACCEPTED
or the first failing check. A new id clashes with a stored row or with any
earlier request of the same operation, accepted or not. Text is empty-as-NULL
and lengths count UTF-8 bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.functions import blank_as_null, is_blank
from paygrid.operators.feed import Applied, asked_rows, earlier_use, first_of, requests_of
from paygrid.operators.joins import cut_to_keys, has_key
from paygrid.operators.payroll import rules_of
from paygrid.sources.schemas import PASSWORD_PLACEHOLDER, RULE_TARGETS

# What at most one employee or payroll row can have; the earliest request to use it wins.
HIRE_KEYS = [["employee_id"], ["company_id", "_nid"]]
PAYROLL_KEYS = [["payroll_id"], ["employee_id", "period_month", "period_year"]]


def _too_long(col: str, n: int):
    return F.octet_length(F.col(col)) > F.lit(n)


def _keyed(tables, op: str, new_id: str, stored: str | None, stored_key: str | None) -> DataFrame:
    r = requests_of(tables["hr_requests"], op)
    r = earlier_use(r, [new_id], "_used_before")
    if stored is not None:
        r = has_key(r, asked_rows(tables, stored, stored_key, new_id, op), [(new_id, stored_key)], "_stored")
    else:
        r = r.withColumn("_stored", F.lit(False))
    return r.withColumn("_dup_key", F.col("_stored") | F.col("_used_before"))


def _known(r: DataFrame, tables, col: str, table: str, key: str, flag: str, kind: str | None = None) -> DataFrame:
    parent = asked_rows(tables, table, key, col)
    return has_key(r, parent if kind is None else rules_of(parent, kind), [(col, key)], flag)


def _split(r: DataFrame, result_cols, row_cols: dict | None = None, target: str | None = None) -> Applied:
    result = r.select(*result_cols, "outcome")
    rejects = r.where(~F.col("outcome").isin("ACCEPTED", "SKIPPED")).select("request_seq", "op", "outcome")
    appended = {}
    if target is not None and row_cols is not None:
        appended[target] = r.where(F.col("outcome") == F.lit("ACCEPTED")).select(
            *[expr.alias(name) for name, expr in row_cols.items()])
    return Applied(result=result, rejects=rejects, appended=appended, checked=r)


def add_companies(tables) -> Applied:
    r = _keyed(tables, "ADD_COMPANY", "company_id", "companies", "company_id")
    r = r.withColumn("outcome", first_of([
        ("MISSING_KEY", F.col("company_id").isNull()),
        ("DUPLICATE_KEY", F.col("_dup_key")),
        ("NULL_VALUE", is_blank("name_text")),
        ("TOO_LONG", _too_long("name_text", 150) | _too_long("email", 100)),
    ]))
    r = r.withColumns({"company_name": F.col("name_text"), "contact_email": F.col("email")})
    null = F.lit(None).cast("string")
    return _split(r, ["request_seq", "company_id", "company_name", "contact_email"], {
        "company_id": F.col("company_id"), "company_name": F.col("company_name"), "tax_office": null,
        "tax_number": null, "contact_person": null, "contact_phone": null,
        "contact_email": blank_as_null("contact_email"), "address": null}, "companies")


def add_departments(tables) -> Applied:
    r = _keyed(tables, "ADD_DEPARTMENT", "department_id", "departments", "department_id")
    r = _known(r, tables, "company_id", "companies", "company_id", "_tenant")
    r = r.withColumn("outcome", first_of([
        ("MISSING_KEY", F.col("department_id").isNull()),
        ("DUPLICATE_KEY", F.col("_dup_key")),
        ("NULL_VALUE", F.col("company_id").isNull() | is_blank("name_text")),
        ("TOO_LONG", _too_long("name_text", 100)),
        ("UNKNOWN_PARENT", ~F.col("_tenant")),
    ])).withColumn("department_name", F.col("name_text"))
    return _split(r, ["request_seq", "department_id", "company_id", "department_name"], {
        "department_id": F.col("department_id"), "fk_company_id": F.col("company_id"),
        "department_name": F.col("department_name")}, "departments")


def add_job_titles(tables) -> Applied:
    r = _keyed(tables, "ADD_JOB_TITLE", "job_title_id", "job_titles", "job_title_id")
    r = _known(r, tables, "company_id", "companies", "company_id", "_tenant")
    r = r.withColumn("outcome", first_of([
        ("MISSING_KEY", F.col("job_title_id").isNull()),
        ("DUPLICATE_KEY", F.col("_dup_key")),
        ("NULL_VALUE", F.col("company_id").isNull() | is_blank("name_text")),
        ("TOO_LONG", _too_long("name_text", 100)),
        ("UNKNOWN_PARENT", ~F.col("_tenant")),
    ])).withColumns({"title_name": F.col("name_text"), "min_base_salary": F.col("amount")})
    return _split(r, ["request_seq", "job_title_id", "company_id", "title_name", "min_base_salary"], {
        "job_title_id": F.col("job_title_id"), "fk_company_id": F.col("company_id"),
        "title_name": F.col("title_name"), "min_base_salary": F.col("min_base_salary")}, "job_titles")


def add_users(tables) -> Applied:
    r = _keyed(tables, "ADD_USER", "user_id", None, None)
    r = _known(r, tables, "company_id", "companies", "company_id", "_tenant")
    r = r.withColumn("outcome", first_of([
        ("MISSING_KEY", F.col("user_id").isNull()),
        ("DUPLICATE_KEY", F.col("_dup_key")),
        ("NULL_VALUE", F.col("company_id").isNull() | is_blank("name_text")),
        ("TOO_LONG", _too_long("name_text", 50) | _too_long("email", 100) | _too_long("role", 30)),
        ("UNKNOWN_PARENT", ~F.col("_tenant")),
    ])).withColumns({"username": F.col("name_text"), "password_hash": F.lit(PASSWORD_PLACEHOLDER)})
    cols = ["request_seq", "user_id", "company_id", "username", "password_hash", "email", "role"]
    return _split(r, cols, {c: F.col(c) for c in cols[1:]}, "users")


def add_employees(tables) -> Applied:
    r = _keyed(tables, "ADD_EMPLOYEE", "employee_id", "employees", "employee_id")
    r = _known(r, tables, "company_id", "companies", "company_id", "_tenant")
    r = _known(r, tables, "department_id", "departments", "department_id", "_dept")
    r = _known(r, tables, "job_title_id", "job_titles", "job_title_id", "_title")
    r = r.withColumn("_nid", blank_as_null("national_id"))
    person = F.concat_ws("|", "company_id", blank_as_null("national_id")).alias("_person")
    employees = tables["employees"].withColumn("_person", F.concat_ws("|", "fk_company_id", blank_as_null("national_id")))
    stored = cut_to_keys(employees, "_person", tables["hr_requests"].where(F.col("op") == "ADD_EMPLOYEE").select(person), "_person")
    stored = stored.select(F.col("fk_company_id").alias("_sc"), blank_as_null("national_id").alias("_sn"))
    r = has_key(r, stored, [("company_id", "_sc"), ("_nid", "_sn")], "_nid_stored", null_safe=True)
    r = earlier_use(r, HIRE_KEYS[1], "_nid_before")
    r = r.withColumn("outcome", first_of([
        ("MISSING_KEY", F.col("employee_id").isNull()),
        ("DUPLICATE_KEY", F.col("_dup_key")),
        ("NULL_VALUE", F.col("company_id").isNull() | F.col("department_id").isNull() | F.col("job_title_id").isNull()
         | is_blank("first_name") | is_blank("last_name")),
        ("TOO_LONG", _too_long("first_name", 50) | _too_long("last_name", 50) | _too_long("national_id", 11)),
        ("UNKNOWN_PARENT", ~F.col("_tenant") | ~F.col("_dept") | ~F.col("_title")),
        ("DUPLICATE_NATIONAL_ID", F.col("_nid_stored") | F.col("_nid_before")),
    ])).withColumns({
        "employee_code": F.concat(F.lit("EMP"), F.col("employee_id").cast("string")),
        "hire_date": F.col("received_at"),
        "children_count": F.lit(0),
    })
    cols = ["request_seq", "employee_id", "company_id", "department_id", "job_title_id", "employee_code",
            "national_id", "first_name", "last_name", "hire_date", "children_count"]
    none_ts = F.lit(None).cast("timestamp_ntz")
    return _split(r, cols, {
        "employee_id": F.col("employee_id"), "fk_company_id": F.col("company_id"),
        "fk_department_id": F.col("department_id"), "fk_job_title_id": F.col("job_title_id"),
        "employee_code": F.col("employee_code"), "national_id": F.col("national_id"),
        "first_name": F.col("first_name"), "last_name": F.col("last_name"), "birth_date": none_ts,
        "marital_status": F.lit(None).cast("string"), "children_count": F.col("children_count"),
        "hire_date": F.col("hire_date")}, "employees")


def add_contracts(tables) -> Applied:
    r = _keyed(tables, "ADD_CONTRACT", "contract_id", "employee_contracts", "contract_id")
    r = _known(r, tables, "company_id", "companies", "company_id", "_tenant")
    r = _known(r, tables, "employee_id", "employees", "employee_id", "_emp")
    r = r.withColumn("outcome", first_of([
        ("MISSING_KEY", F.col("contract_id").isNull()),
        ("DUPLICATE_KEY", F.col("_dup_key")),
        ("NULL_VALUE", F.col("employee_id").isNull() | F.col("company_id").isNull()),
        ("UNKNOWN_PARENT", ~F.col("_emp") | ~F.col("_tenant")),
    ]))
    r = with_contract_defaults(r)
    cols = ["request_seq", "contract_id", "employee_id", "company_id", "salary_multiplier",
            "additional_fixed_salary", "contract_start_date", "is_active"]
    return _split(r, cols, {
        "contract_id": F.col("contract_id"), "fk_employee_id": F.col("employee_id"),
        "fk_company_id": F.col("company_id"), "salary_multiplier": F.col("salary_multiplier"),
        "additional_fixed_salary": F.col("additional_fixed_salary"),
        "contract_start_date": F.col("contract_start_date"), "contract_end_date": F.col("contract_end_date"),
        "is_active": F.col("is_active")}, "employee_contracts")


# Defaults of employee_contracts for columns a request does not carry.
CONTRACT_DEFAULTS = {
    "salary_multiplier": ("decimal(5,4)", "1.0000"),
    "additional_fixed_salary": ("decimal(15,2)", "0.00"),
    "is_active": ("int", "1"),
    "contract_end_date": ("timestamp_ntz", None),
}


def apply_defaults(df: DataFrame, defaults: dict[str, tuple[str, str | None]]) -> DataFrame:
    """Add columns the rows do not carry, with their defaults; present columns keep their values, NULL too."""
    missing = {c: F.lit(v).cast(t) for c, (t, v) in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def with_contract_defaults(requests: DataFrame) -> DataFrame:
    """Contract rows from ADD_CONTRACT requests: the request's multiplier, start at request time."""
    carried = requests.withColumn("contract_start_date", F.col("received_at"))
    return apply_defaults(carried, CONTRACT_DEFAULTS)


def contract_defaults(tables) -> DataFrame:
    r = requests_of(tables["hr_requests"], "ADD_CONTRACT").select(
        "request_seq", "contract_id", "salary_multiplier", "received_at")
    r = with_contract_defaults(r)
    return r.select("request_seq", "contract_id", "salary_multiplier", "additional_fixed_salary", "is_active",
                    "contract_end_date")


def add_payrolls(tables) -> Applied:
    r = _keyed(tables, "ADD_PAYROLL", "payroll_id", "payroll_summary", "payroll_id")
    r = _known(r, tables, "company_id", "companies", "company_id", "_tenant")
    r = _known(r, tables, "employee_id", "employees", "employee_id", "_emp")
    stored = asked_rows(tables, "payroll_summary", "fk_employee_id", "employee_id", "ADD_PAYROLL").select(
        F.col("fk_employee_id").alias("_pe"), F.col("period_month").alias("_pm"), F.col("period_year").alias("_py"))
    r = has_key(r, stored, [("employee_id", "_pe"), ("period_month", "_pm"), ("period_year", "_py")], "_period_stored")
    r = earlier_use(r, PAYROLL_KEYS[1], "_period_before")
    nulls = F.lit(False)
    for c in ("employee_id", "company_id", "period_month", "period_year", "gross_salary", "net_salary", "total_tax"):
        nulls = nulls | F.col(c).isNull()
    r = r.withColumn("outcome", first_of([
        ("MISSING_KEY", F.col("payroll_id").isNull()),
        ("DUPLICATE_KEY", F.col("_dup_key")),
        ("NULL_VALUE", nulls),
        ("TOO_LONG", _too_long("payment_status", 30)),
        ("UNKNOWN_PARENT", ~F.col("_emp") | ~F.col("_tenant")),
        ("DUPLICATE_PERIOD", F.col("_period_stored") | F.col("_period_before")),
    ])).withColumn("payment_date", F.col("received_at"))
    cols = ["request_seq", "payroll_id", "employee_id", "company_id", "period_month", "period_year",
            "gross_salary", "net_salary", "total_tax", "payment_status", "payment_date"]
    return _split(r, cols, {
        "payroll_id": F.col("payroll_id"), "fk_employee_id": F.col("employee_id"),
        "fk_company_id": F.col("company_id"), "period_month": F.col("period_month"),
        "period_year": F.col("period_year"), "gross_salary": F.col("gross_salary"),
        "net_salary": F.col("net_salary"), "total_tax": F.col("total_tax"),
        "payment_status": F.col("payment_status"), "payment_date": F.col("payment_date")}, "payroll_summary")


def _post(tables, op: str, new_id: str, stored: str, stored_key: str, kind: str, skip_non_positive: bool):
    r = _keyed(tables, op, new_id, stored, stored_key)
    r = _known(r, tables, "company_id", "companies", "company_id", "_tenant")
    r = _known(r, tables, "employee_id", "employees", "employee_id", "_emp")
    r = _known(r, tables, "type_id", "pay_rules", "rule_id", "_type", kind=kind)
    nulls = F.lit(False)
    for c in ("employee_id", "company_id", "type_id", "amount", "entry_date"):
        nulls = nulls | F.col(c).isNull()
    checks = [("MISSING_KEY", F.col(new_id).isNull()), ("DUPLICATE_KEY", F.col("_dup_key")), ("NULL_VALUE", nulls)]
    if skip_non_positive:
        checks.append(("SKIPPED", F.col("amount") <= F.lit(0)))
    checks.append(("UNKNOWN_PARENT", ~F.col("_emp") | ~F.col("_tenant") | ~F.col("_type")))
    return r.withColumn("outcome", first_of(checks))


def post_allowances(tables) -> Applied:
    r = _post(tables, "POST_ALLOWANCE", "allowance_id", "employee_allowances", "emp_allowance_id",
              "ALLOWANCE_TYPE", False)
    r = r.withColumns({"emp_allowance_id": F.col("allowance_id"), "allowance_type_id": F.col("type_id"),
                       "payment_date": F.col("entry_date")})
    cols = ["request_seq", "emp_allowance_id", "employee_id", "company_id", "allowance_type_id", "amount",
            "payment_date"]
    return _split(r, cols, {
        "emp_allowance_id": F.col("emp_allowance_id"), "fk_employee_id": F.col("employee_id"),
        "fk_company_id": F.col("company_id"), "fk_allowance_type_id": F.col("allowance_type_id"),
        "amount": F.col("amount"), "payment_date": F.col("payment_date")}, "employee_allowances")


def post_deductions(tables) -> Applied:
    r = _post(tables, "POST_DEDUCTION", "deduction_id", "employee_deductions", "emp_deduction_id",
              "DEDUCTION_TYPE", True)
    r = r.withColumns({"emp_deduction_id": F.col("deduction_id"), "deduction_type_id": F.col("type_id"),
                       "deduction_date": F.col("entry_date")})
    cols = ["request_seq", "emp_deduction_id", "employee_id", "company_id", "deduction_type_id", "amount",
            "deduction_date"]
    return _split(r, cols, {
        "emp_deduction_id": F.col("emp_deduction_id"), "fk_employee_id": F.col("employee_id"),
        "fk_company_id": F.col("company_id"), "fk_deduction_type_id": F.col("deduction_type_id"),
        "amount": F.col("amount"), "deduction_date": F.col("deduction_date")}, "employee_deductions")


# What each rule kind must carry to be loaded into its typed table.
RULE_REQUIRED = {
    "TAX_SLAB": ("min_income", "tax_rate"),
    "STATUTORY_RATE": ("rule_name", "rate", "effective_date"),
    "ALLOWANCE_TYPE": ("fk_company_id", "rule_name"),
    "DEDUCTION_TYPE": ("fk_company_id", "rule_name"),
}


def load_pay_rules(pay_rules: DataFrame, companies: DataFrame) -> DataFrame:
    """Each rule with its target table and the first violation of its kind's rules."""
    kind = F.col("rule_kind")
    target = F.lit(None).cast("string")
    missing = F.lit(False)
    for k, t in RULE_TARGETS.items():
        target = F.when(kind == F.lit(k), F.lit(t)).otherwise(target)
        miss = F.lit(False)
        for c in RULE_REQUIRED[k]:
            miss = miss | (is_blank(c) if c == "rule_name" else F.col(c).isNull())
        missing = F.when(kind == F.lit(k), miss).otherwise(missing)
    r = has_key(pay_rules, companies, [("fk_company_id", "company_id")], "_tenant")
    r = r.withColumn("target_table", target)
    r = r.withColumn("violation", first_of([
        ("UNKNOWN_KIND", F.col("target_table").isNull()),
        ("NULL_VALUE", missing),
        ("TOO_LONG", F.octet_length("rule_name") > F.lit(100)),
        ("UNKNOWN_PARENT", F.col("fk_company_id").isNotNull() & ~F.col("_tenant")),
    ], accepted="__none__"))
    r = r.withColumn("violation", F.when(F.col("violation") != F.lit("__none__"), F.col("violation")))
    return r.drop("_tenant")


def typed_rule_tables(checked: DataFrame) -> dict[str, DataFrame]:
    """The four rule tables from rows without violation."""
    ok = checked.where(F.col("violation").isNull())
    return {
        "tax_slabs": ok.where(F.col("rule_kind") == "TAX_SLAB").select(
            F.col("rule_id").alias("slab_id"), "fk_company_id", "min_income", "max_income", "tax_rate"),
        "statutory_parameters": ok.where(F.col("rule_kind") == "STATUTORY_RATE").select(
            F.col("rule_id").alias("param_id"), "fk_company_id", F.col("rule_name").alias("param_name"), "rate",
            "effective_date"),
        "allowance_types": ok.where(F.col("rule_kind") == "ALLOWANCE_TYPE").select(
            F.col("rule_id").alias("allowance_type_id"), "fk_company_id",
            F.col("rule_name").alias("allowance_name"), "is_taxable"),
        "deduction_types": ok.where(F.col("rule_kind") == "DEDUCTION_TYPE").select(
            F.col("rule_id").alias("deduction_type_id"), "fk_company_id",
            F.col("rule_name").alias("deduction_name")),
    }

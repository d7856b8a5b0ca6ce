"""Declared schemas of the payroll tables, with their keys and column rules.

Everything the integrity checks need (primary keys, references, NOT NULL
columns, byte limits, digit limits, business keys) is kept here as plain data
so that every job reads the same definition.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
TS = T.TimestampNTZType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "companies": _struct(
        ("company_id", T.LongType()),
        ("company_name", T.StringType()),
        ("tax_office", T.StringType()),
        ("tax_number", T.StringType()),
        ("contact_person", T.StringType()),
        ("contact_phone", T.StringType()),
        ("contact_email", T.StringType()),
        ("address", T.StringType()),
    ),
    "departments": _struct(
        ("department_id", T.LongType()),
        ("fk_company_id", T.LongType()),
        ("department_name", T.StringType()),
    ),
    "job_titles": _struct(
        ("job_title_id", T.LongType()),
        ("fk_company_id", T.LongType()),
        ("title_name", T.StringType()),
        ("min_base_salary", MONEY),
    ),
    "pay_rules": _struct(
        ("rule_id", T.LongType()),
        ("rule_kind", T.StringType()),
        ("fk_company_id", T.LongType()),
        ("rule_name", T.StringType()),
        ("min_income", MONEY),
        ("max_income", MONEY),
        ("tax_rate", T.DecimalType(5, 2)),
        ("rate", T.DecimalType(5, 4)),
        ("effective_date", TS),
        ("is_taxable", T.IntegerType()),
    ),
    "employees": _struct(
        ("employee_id", T.LongType()),
        ("fk_company_id", T.LongType()),
        ("fk_department_id", T.LongType()),
        ("fk_job_title_id", T.LongType()),
        ("employee_code", T.StringType()),
        ("national_id", T.StringType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("birth_date", TS),
        ("marital_status", T.StringType()),
        ("children_count", T.IntegerType()),
        ("hire_date", TS),
    ),
    "employee_contracts": _struct(
        ("contract_id", T.LongType()),
        ("fk_employee_id", T.LongType()),
        ("fk_company_id", T.LongType()),
        ("salary_multiplier", T.DecimalType(5, 4)),
        ("additional_fixed_salary", MONEY),
        ("contract_start_date", TS),
        ("contract_end_date", TS),
        ("is_active", T.IntegerType()),
    ),
    "attendance_records": _struct(
        ("attendance_id", T.LongType()),
        ("fk_employee_id", T.LongType()),
        ("fk_company_id", T.LongType()),
        ("record_month", T.IntegerType()),
        ("record_year", T.IntegerType()),
        ("worked_days", T.DecimalType(4, 1)),
        ("overtime_hours", T.DecimalType(5, 1)),
    ),
    "employee_allowances": _struct(
        ("emp_allowance_id", T.LongType()),
        ("fk_employee_id", T.LongType()),
        ("fk_company_id", T.LongType()),
        ("fk_allowance_type_id", T.LongType()),
        ("amount", MONEY),
        ("payment_date", TS),
    ),
    "employee_deductions": _struct(
        ("emp_deduction_id", T.LongType()),
        ("fk_employee_id", T.LongType()),
        ("fk_company_id", T.LongType()),
        ("fk_deduction_type_id", T.LongType()),
        ("amount", MONEY),
        ("deduction_date", TS),
    ),
    "payroll_summary": _struct(
        ("payroll_id", T.LongType()),
        ("fk_employee_id", T.LongType()),
        ("fk_company_id", T.LongType()),
        ("period_month", T.IntegerType()),
        ("period_year", T.IntegerType()),
        ("gross_salary", MONEY),
        ("net_salary", MONEY),
        ("total_tax", MONEY),
        ("payment_status", T.StringType()),
        ("payment_date", TS),
    ),
    "payroll_logs": _struct(
        ("log_id", T.LongType()),
        ("fk_payroll_id", T.LongType()),
        ("fk_company_id", T.LongType()),
        ("fk_user_id", T.LongType()),
        ("action_type", T.StringType()),
        ("action_timestamp", TS),
    ),
    "hr_requests": _struct(
        ("request_seq", T.LongType()),
        ("received_at", TS),
        ("op", T.StringType()),
        ("company_id", T.LongType()),
        ("acting_user_id", T.LongType()),
        ("employee_id", T.LongType()),
        ("department_id", T.LongType()),
        ("job_title_id", T.LongType()),
        ("contract_id", T.LongType()),
        ("attendance_id", T.LongType()),
        ("payroll_id", T.LongType()),
        ("allowance_id", T.LongType()),
        ("deduction_id", T.LongType()),
        ("user_id", T.LongType()),
        ("type_id", T.LongType()),
        ("name_text", T.StringType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("national_id", T.StringType()),
        ("email", T.StringType()),
        ("role", T.StringType()),
        ("amount", MONEY),
        ("salary_multiplier", T.DecimalType(5, 4)),
        ("period_month", T.IntegerType()),
        ("period_year", T.IntegerType()),
        ("worked_days", T.DecimalType(4, 1)),
        ("overtime_hours", T.DecimalType(5, 1)),
        ("gross_salary", MONEY),
        ("net_salary", MONEY),
        ("total_tax", MONEY),
        ("payment_status", T.StringType()),
        ("entry_date", TS),
    ),
}

# Table order used for row-count reports and multi-table checks.
TABLES: tuple[str, ...] = (
    "companies",
    "departments",
    "job_titles",
    "pay_rules",
    "employees",
    "employee_contracts",
    "attendance_records",
    "employee_allowances",
    "employee_deductions",
    "payroll_summary",
    "payroll_logs",
    "hr_requests",
)

STORED_TABLES: tuple[str, ...] = TABLES[:-1]


def primary_key(table: str) -> str:
    """Every table's key is its first column."""
    return SCHEMAS[table].fieldNames()[0]


# Child column -> (parent table, parent key, rule kind the parent row must have).
REFERENCES: tuple[tuple[str, str, str, str | None], ...] = tuple(
    [(t, "fk_company_id", "companies", None) for t in (
        "departments", "job_titles", "pay_rules", "employees", "employee_contracts",
        "attendance_records", "employee_allowances", "employee_deductions",
        "payroll_summary", "payroll_logs")]
    + [
        ("employees", "fk_department_id", "departments", None),
        ("employees", "fk_job_title_id", "job_titles", None),
    ]
    + [(t, "fk_employee_id", "employees", None) for t in (
        "employee_contracts", "attendance_records", "employee_allowances",
        "employee_deductions", "payroll_summary")]
    + [
        ("employee_allowances", "fk_allowance_type_id", "pay_rules", "ALLOWANCE_TYPE"),
        ("employee_deductions", "fk_deduction_type_id", "pay_rules", "DEDUCTION_TYPE"),
    ]
)

# Columns that must hold a value (empty text counts as missing).
NOT_NULL: dict[str, tuple[str, ...]] = {
    "companies": ("company_name",),
    "departments": ("fk_company_id", "department_name"),
    "job_titles": ("fk_company_id", "title_name"),
    "pay_rules": (),
    "employees": ("fk_company_id", "fk_department_id", "fk_job_title_id",
                  "first_name", "last_name", "hire_date"),
    "employee_contracts": ("fk_employee_id", "fk_company_id", "contract_start_date"),
    "attendance_records": ("fk_employee_id", "fk_company_id", "record_month", "record_year"),
    "employee_allowances": ("fk_employee_id", "fk_company_id", "fk_allowance_type_id",
                            "amount", "payment_date"),
    "employee_deductions": ("fk_employee_id", "fk_company_id", "fk_deduction_type_id",
                            "amount", "deduction_date"),
    "payroll_summary": ("fk_employee_id", "fk_company_id", "period_month", "period_year",
                        "gross_salary", "net_salary", "total_tax"),
    "payroll_logs": ("fk_payroll_id", "fk_company_id", "action_type"),
}

# Text columns and their limit in UTF-8 bytes.
MAX_BYTES: dict[str, tuple[tuple[str, int], ...]] = {
    "companies": (("company_name", 150), ("tax_office", 100), ("tax_number", 20),
                  ("contact_person", 100), ("contact_phone", 20), ("contact_email", 100),
                  ("address", 500)),
    "departments": (("department_name", 100),),
    "job_titles": (("title_name", 100),),
    "pay_rules": (("rule_name", 100),),
    "employees": (("employee_code", 30), ("national_id", 11), ("first_name", 50),
                  ("last_name", 50), ("marital_status", 20)),
    "employee_contracts": (),
    "attendance_records": (),
    "employee_allowances": (),
    "employee_deductions": (),
    "payroll_summary": (("payment_status", 30),),
    "payroll_logs": (("action_type", 50),),
}

# Integer columns and the number of decimal digits their declared type allows.
MAX_DIGITS: dict[str, tuple[tuple[str, int], ...]] = {
    "pay_rules": (("is_taxable", 1),),
    "employees": (("children_count", 2),),
    "employee_contracts": (("is_active", 1),),
    "attendance_records": (("record_month", 2), ("record_year", 4)),
    "payroll_summary": (("period_month", 2), ("period_year", 4)),
}

# Composite unique keys: name -> (table, columns).
UNIQUE_KEYS: dict[str, tuple[str, tuple[str, ...]]] = {
    "company_national_id": ("employees", ("fk_company_id", "national_id")),
    "company_code": ("employees", ("fk_company_id", "employee_code")),
    "attendance_period": ("attendance_records", ("fk_employee_id", "record_month", "record_year")),
    "payroll_period": ("payroll_summary", ("fk_employee_id", "period_month", "period_year")),
}

# Audit action texts; these strings are data and must stay exactly as written.
ACTION_INSERT = "INSERT - YENI BORDRO HESAPLANDI"
ACTION_UPDATE = "UPDATE - BORDRO RAKAMLARI DEGISTIRILDI"
ACTION_DELETE = "DELETE - BORDRO IPTAL EDILDI"

# Rule kinds in pay_rules and the typed table each one feeds.
RULE_TARGETS: dict[str, str] = {
    "TAX_SLAB": "tax_slabs",
    "STATUTORY_RATE": "statutory_parameters",
    "ALLOWANCE_TYPE": "allowance_types",
    "DEDUCTION_TYPE": "deduction_types",
}

# The open tax bracket ends here when max_income is NULL.
OPEN_BRACKET_CAP = "99999999999"

# The seventeen change-feed operations.
OPS: tuple[str, ...] = (
    "ADD_COMPANY", "ADD_DEPARTMENT", "ADD_JOB_TITLE", "ADD_USER", "ADD_EMPLOYEE",
    "ADD_CONTRACT", "ADD_PAYROLL", "AMEND_PAYROLL", "DELETE_PAYROLL",
    "REASSIGN_EMPLOYEE", "REVISE_CONTRACT", "DELETE_EMPLOYEE", "CORRECT_ATTENDANCE",
    "UPSERT_ATTENDANCE", "POST_ALLOWANCE", "POST_DEDUCTION", "DELETE_ALLOWANCE",
)

# The id column each operation creates or targets.
OP_TARGET_ID: dict[str, str] = {
    "ADD_COMPANY": "company_id",
    "ADD_DEPARTMENT": "department_id",
    "ADD_JOB_TITLE": "job_title_id",
    "ADD_USER": "user_id",
    "ADD_EMPLOYEE": "employee_id",
    "ADD_CONTRACT": "contract_id",
    "ADD_PAYROLL": "payroll_id",
    "AMEND_PAYROLL": "payroll_id",
    "DELETE_PAYROLL": "payroll_id",
    "REASSIGN_EMPLOYEE": "employee_id",
    "REVISE_CONTRACT": "employee_id",
    "DELETE_EMPLOYEE": "employee_id",
    "CORRECT_ATTENDANCE": "attendance_id",
    "UPSERT_ATTENDANCE": "employee_id",
    "POST_ALLOWANCE": "allowance_id",
    "POST_DEDUCTION": "deduction_id",
    "DELETE_ALLOWANCE": "allowance_id",
}

# Further ids or fields an operation cannot do without.
OP_EXTRA_REQUIRED: dict[str, tuple[str, ...]] = {
    "ADD_CONTRACT": ("employee_id",),
    "ADD_PAYROLL": ("employee_id",),
    "CORRECT_ATTENDANCE": ("employee_id",),
    "POST_ALLOWANCE": ("employee_id",),
    "POST_DEDUCTION": ("employee_id",),
    "UPSERT_ATTENDANCE": ("period_month", "period_year"),
}

PASSWORD_PLACEHOLDER = "HASHED_PWD"

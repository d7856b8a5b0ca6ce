"""Reference SQL for the jobs, written for DuckDB over views named after the tables.

Each constant states in plain SQL what one job returns, with the jobs' default
parameters (pay period December 2025, run at 2026-01-02 10:00, report period
November 2025). Tests run both and compare. The SQL is written for clarity,
not speed: tenant-or-global rules use OR joins and first rows use windows.
"""

from __future__ import annotations

import calendar

_PAY_CALCULATION_TEMPLATE = """
WITH active AS (
  SELECT fk_employee_id, contract_id, salary_multiplier, additional_fixed_salary
  FROM (SELECT *, row_number() OVER (PARTITION BY fk_employee_id ORDER BY contract_id) AS rn
        FROM employee_contracts WHERE is_active = 1) WHERE rn = 1
), allow_rows AS (
  SELECT DISTINCT emp_allowance_id, fk_employee_id, fk_allowance_type_id, amount FROM employee_allowances
  WHERE payment_date >= TIMESTAMP '{start}' AND payment_date < TIMESTAMP '{end}'
), allow AS (
  SELECT a.fk_employee_id,
         CAST(sum(CASE WHEN t.is_taxable = 1 THEN a.amount END) AS DECIMAL(17,2)) AS taxable,
         CAST(sum(CASE WHEN t.is_taxable = 1 THEN NULL ELSE a.amount END) AS DECIMAL(17,2)) AS exempt
  FROM allow_rows a LEFT JOIN (SELECT rule_id, is_taxable FROM pay_rules WHERE rule_kind = 'ALLOWANCE_TYPE') t
    ON a.fk_allowance_type_id = t.rule_id
  GROUP BY a.fk_employee_id
), ded AS (
  SELECT fk_employee_id, CAST(sum(amount) AS DECIMAL(17,2)) AS deductions
  FROM (SELECT DISTINCT emp_deduction_id, fk_employee_id, amount FROM employee_deductions
        WHERE deduction_date >= TIMESTAMP '{start}' AND deduction_date < TIMESTAMP '{end}')
  GROUP BY fk_employee_id
), paid AS (
  SELECT DISTINCT fk_employee_id FROM payroll_summary WHERE period_month = {month} AND period_year = {year} AND {count_paid}
), g0 AS (
  SELECT e.employee_id, e.fk_company_id AS company_id, t.job_title_id IS NOT NULL AS title_found,
         t.min_base_salary AS base_salary, c.contract_id, c.salary_multiplier,
         CAST(coalesce(c.additional_fixed_salary, 0) AS DECIMAL(15,2)) AS additional_fixed,
         CAST(t.min_base_salary * c.salary_multiplier + coalesce(c.additional_fixed_salary, 0) AS DECIMAL(24,6))
           AS contract_salary,
         coalesce(a.taxable, 0) AS taxable_allowances, coalesce(a.exempt, 0) AS exempt_allowances,
         coalesce(d.deductions, 0) AS deductions, p.fk_employee_id IS NOT NULL AS already_paid
  FROM employees e
  LEFT JOIN job_titles t ON t.job_title_id = e.fk_job_title_id
  LEFT JOIN active c ON c.fk_employee_id = e.employee_id
  LEFT JOIN allow a ON a.fk_employee_id = e.employee_id
  LEFT JOIN ded d ON d.fk_employee_id = e.employee_id
  LEFT JOIN paid p ON p.fk_employee_id = e.employee_id
), g AS (
  SELECT *, CAST(contract_salary + taxable_allowances AS DECIMAL(24,6)) AS gross FROM g0
), bracket AS (
  SELECT employee_id, slab_id, tax_rate FROM (
    SELECT g.employee_id, s.rule_id AS slab_id, s.tax_rate,
           row_number() OVER (PARTITION BY g.employee_id ORDER BY (s.fk_company_id IS NULL), s.rule_id) AS rn
    FROM g JOIN pay_rules s ON s.rule_kind = 'TAX_SLAB'
      AND (s.fk_company_id = g.company_id OR s.fk_company_id IS NULL)
      AND g.gross >= s.min_income AND g.gross <= coalesce(s.max_income, 99999999999)) WHERE rn = 1
), statutory AS (
  SELECT g.employee_id, CAST(coalesce(sum(r.rate), 0) AS DECIMAL(7,4)) AS statutory_rate
  FROM g LEFT JOIN pay_rules r ON r.rule_kind = 'STATUTORY_RATE'
    AND (r.fk_company_id = g.company_id OR r.fk_company_id IS NULL)
    AND r.effective_date <= TIMESTAMP '{cutoff}'
  GROUP BY g.employee_id
), c1 AS (
  SELECT g.*, b.slab_id, b.tax_rate, s.statutory_rate,
         g.gross * b.tax_rate * 0.01 AS income_tax, g.gross * s.statutory_rate AS statutory_cut
  FROM g LEFT JOIN bracket b USING (employee_id) LEFT JOIN statutory s USING (employee_id)
), calc AS (
  SELECT *, income_tax + statutory_cut AS total_tax,
         gross - (income_tax + statutory_cut) - deductions + exempt_allowances AS net,
         CASE WHEN already_paid THEN 'ALREADY_PAID' WHEN NOT title_found THEN 'NO_JOB_TITLE'
              WHEN base_salary IS NULL THEN 'NO_BASE_SALARY' WHEN contract_id IS NULL THEN 'NO_ACTIVE_CONTRACT'
              WHEN salary_multiplier IS NULL THEN 'NO_MULTIPLIER' WHEN slab_id IS NULL THEN 'NO_TAX_BRACKET'
         END AS reason
  FROM c1
)
"""


def pay_calculation(month: int, year: int, count_paid: bool = True) -> str:
    """Every employee's pay figures for one month; ``count_paid`` marks stored rows of the month as paid."""
    start = f"{year:04d}-{month:02d}-01 00:00:00"
    end = f"{year + (month == 12):04d}-{month % 12 + 1:02d}-01 00:00:00"
    cutoff = f"{year:04d}-{month:02d}-{calendar.monthrange(year, month)[1]:02d} 00:00:00"
    return _PAY_CALCULATION_TEMPLATE.format(start=start, end=end, month=month, year=year, cutoff=cutoff,
                                            count_paid="TRUE" if count_paid else "FALSE")


# Figures of the December 2025 pay calculation for every employee.
PAY_CALCULATION = pay_calculation(12, 2025)

PAYROLL_RUN_SQL = PAY_CALCULATION + """
SELECT employee_id, company_id, 12 AS period_month, 2025 AS period_year,
       CAST(gross AS DECIMAL(15,2)) AS gross_salary, CAST(total_tax AS DECIMAL(15,2)) AS total_tax,
       CAST(net AS DECIMAL(15,2)) AS net_salary, 'PAID' AS payment_status,
       TIMESTAMP '2026-01-02 10:00:00' AS payment_date
FROM calc WHERE reason IS NULL
"""

PAYROLL_RUN_REJECTS_SQL = PAY_CALCULATION + """
SELECT employee_id, company_id, reason FROM calc WHERE reason IS NOT NULL
"""

PAYSLIP_DETAIL_SQL = PAY_CALCULATION + """
SELECT employee_id, base_salary, salary_multiplier, additional_fixed,
       CAST(contract_salary AS DECIMAL(38,10)) AS contract_salary, taxable_allowances, exempt_allowances, deductions,
       CAST(gross AS DECIMAL(38,10)) AS gross, tax_rate, CAST(income_tax AS DECIMAL(38,10)) AS income_tax,
       statutory_rate, CAST(statutory_cut AS DECIMAL(38,10)) AS statutory_cut,
       CAST(total_tax AS DECIMAL(38,10)) AS total_tax, CAST(net AS DECIMAL(38,10)) AS net
FROM calc WHERE reason IS NULL
"""

NET_PAY_SQL = PAY_CALCULATION + """
SELECT employee_id, deductions, CAST(total_tax AS DECIMAL(38,10)) AS total_tax, CAST(net AS DECIMAL(38,10)) AS net,
       CAST(gross AS DECIMAL(15,2)) AS rounded_gross, CAST(total_tax AS DECIMAL(15,2)) AS rounded_tax,
       CAST(net AS DECIMAL(15,2)) AS rounded_net
FROM calc WHERE reason IS NULL
"""

BASE_SALARY_SQL = """
SELECT e.employee_id, e.fk_company_id AS company_id, e.first_name, e.last_name, e.fk_job_title_id AS job_title_id,
       t.job_title_id IS NOT NULL AS title_found, t.min_base_salary AS base_salary
FROM employees e LEFT JOIN job_titles t ON t.job_title_id = e.fk_job_title_id
"""

CONTRACT_SALARY_SQL = PAY_CALCULATION + """
SELECT employee_id, contract_id, base_salary, salary_multiplier, additional_fixed,
       CAST(contract_salary AS DECIMAL(38,6)) AS contract_salary
FROM calc WHERE contract_id IS NOT NULL
"""

GROSS_PAY_SQL = PAY_CALCULATION + """
SELECT employee_id, taxable_allowances, exempt_allowances, CAST(gross AS DECIMAL(38,6)) AS gross FROM calc
"""

TAX_BRACKET_SQL = PAY_CALCULATION + """
SELECT employee_id, CAST(gross AS DECIMAL(38,6)) AS gross, slab_id, tax_rate FROM calc WHERE gross IS NOT NULL
"""

INCOME_TAX_SQL = PAY_CALCULATION + """
SELECT employee_id, CAST(gross AS DECIMAL(38,6)) AS gross, tax_rate, CAST(income_tax AS DECIMAL(38,10)) AS income_tax
FROM calc WHERE gross IS NOT NULL AND slab_id IS NOT NULL
"""

STATUTORY_CONTRIBUTION_SQL = PAY_CALCULATION + """
SELECT employee_id, statutory_rate, CAST(statutory_cut AS DECIMAL(38,10)) AS statutory_cut
FROM calc WHERE gross IS NOT NULL
"""

# ---------------------------------------------------------------- reports

EMPLOYEE_REPORT_SQL = """
SELECT e.fk_company_id AS company_id, e.employee_id, c.contract_id, e.employee_code, e.national_id, e.first_name,
       e.last_name, d.department_name, t.title_name, c.salary_multiplier
FROM employees e
JOIN departments d ON d.department_id = e.fk_department_id
JOIN job_titles t ON t.job_title_id = e.fk_job_title_id
JOIN employee_contracts c ON c.fk_employee_id = e.employee_id AND c.is_active = 1
ORDER BY company_id NULLS LAST, first_name NULLS LAST, last_name NULLS LAST, employee_id, contract_id
"""

EMPLOYEE_REPORT_WITH_INACTIVE_SQL = """
SELECT e.fk_company_id AS company_id, e.employee_id, c.contract_id, e.employee_code, e.national_id, e.first_name,
       e.last_name, d.department_name, t.title_name, c.salary_multiplier
FROM employees e
JOIN departments d ON d.department_id = e.fk_department_id
JOIN job_titles t ON t.job_title_id = e.fk_job_title_id
LEFT JOIN employee_contracts c ON c.fk_employee_id = e.employee_id AND c.is_active = 1
ORDER BY company_id NULLS LAST, first_name NULLS LAST, last_name NULLS LAST, employee_id, contract_id
"""

MONTHLY_PAYROLL_REPORT_SQL = """
SELECT p.fk_company_id AS company_id, p.payroll_id,
       coalesce(e.first_name, '') || ' ' || coalesce(e.last_name, '') AS full_name,
       p.gross_salary, p.total_tax, p.net_salary, p.payment_status
FROM payroll_summary p JOIN employees e ON e.employee_id = p.fk_employee_id
WHERE p.period_month = 11 AND p.period_year = 2025
"""

PAYROLL_HISTORY_SQL = """
WITH ids AS (
  SELECT payroll_id FROM payroll_summary UNION SELECT fk_payroll_id FROM payroll_logs
), last AS (
  SELECT fk_payroll_id, fk_company_id, action_type FROM payroll_logs
  QUALIFY row_number() OVER (PARTITION BY fk_payroll_id ORDER BY log_id DESC) = 1
), changed AS (
  SELECT fk_payroll_id, count(*) AS n
  FROM (SELECT DISTINCT fk_payroll_id, fk_user_id, action_timestamp FROM payroll_logs WHERE action_type = 'UPDATE - BORDRO RAKAMLARI DEGISTIRILDI')
  GROUP BY fk_payroll_id
), created AS (
  SELECT fk_payroll_id, min(action_timestamp) AS t FROM payroll_logs WHERE action_type = 'INSERT - YENI BORDRO HESAPLANDI' GROUP BY fk_payroll_id
), cancelled AS (
  SELECT fk_payroll_id, max(action_timestamp) AS t FROM payroll_logs WHERE action_type = 'DELETE - BORDRO IPTAL EDILDI' GROUP BY fk_payroll_id
), stored AS (
  SELECT payroll_id, min(fk_company_id) AS company_id FROM payroll_summary GROUP BY payroll_id
)
SELECT i.payroll_id, CASE WHEN s.payroll_id IS NOT NULL THEN s.company_id ELSE l.fk_company_id END AS company_id, s.payroll_id IS NOT NULL AS stored,
       c.t AS created_at, coalesce(u.n, 0) AS changes, d.t AS cancelled_at,
       CASE WHEN s.payroll_id IS NOT NULL AND c.fk_payroll_id IS NULL THEN 'NO_INSERT'
            WHEN s.payroll_id IS NOT NULL AND l.action_type LIKE 'DELETE - BORDRO IPTAL EDILDI' THEN 'STILL_STORED'
            WHEN s.payroll_id IS NULL AND l.action_type NOT LIKE 'DELETE - BORDRO IPTAL EDILDI' THEN 'VANISHED' END AS finding
FROM ids i LEFT JOIN stored s USING (payroll_id) LEFT JOIN last l ON l.fk_payroll_id = i.payroll_id LEFT JOIN changed u ON u.fk_payroll_id = i.payroll_id
  LEFT JOIN created c ON c.fk_payroll_id = i.payroll_id LEFT JOIN cancelled d ON d.fk_payroll_id = i.payroll_id
"""

PAYROLL_REGISTER_SQL = """
SELECT p.payroll_id, p.fk_employee_id AS employee_id,
       coalesce(e.first_name, '') || ' ' || coalesce(e.last_name, '') AS full_name,
       CAST(p.period_month AS VARCHAR) || '/' || CAST(p.period_year AS VARCHAR) AS period_label,
       p.gross_salary, p.total_tax, p.net_salary, p.payment_status
FROM payroll_summary p JOIN employees e ON e.employee_id = p.fk_employee_id
ORDER BY p.payroll_id
"""

AUDIT_TRAIL_SQL = """
SELECT log_id, fk_payroll_id AS payroll_id, fk_company_id AS company_id, action_type,
       strftime(action_timestamp, '%Y-%m-%d %H:%M:%S') AS action_time
FROM payroll_logs ORDER BY log_id
"""

PAY_COMPONENT_BREAKDOWN_SQL = """
WITH a AS (
  SELECT DISTINCT emp_allowance_id, fk_employee_id, fk_allowance_type_id, amount FROM employee_allowances
  WHERE payment_date >= TIMESTAMP '2025-12-01 00:00:00' AND payment_date < TIMESTAMP '2026-01-01 00:00:00'
), t AS (SELECT rule_id, rule_name FROM pay_rules WHERE rule_kind = 'ALLOWANCE_TYPE'),
atot AS (
  SELECT a.fk_employee_id,
         sum(CASE WHEN t.rule_name = 'Meal' THEN a.amount END) AS meal,
         sum(CASE WHEN t.rule_name = 'Bonus' THEN a.amount END) AS bonus
  FROM a LEFT JOIN t ON t.rule_id = a.fk_allowance_type_id GROUP BY a.fk_employee_id
), d AS (
  SELECT fk_employee_id, sum(amount) AS ded
  FROM (SELECT DISTINCT emp_deduction_id, fk_employee_id, amount FROM employee_deductions
        WHERE deduction_date >= TIMESTAMP '2025-12-01 00:00:00' AND deduction_date < TIMESTAMP '2026-01-01 00:00:00')
  GROUP BY fk_employee_id
)
SELECT e.employee_id, coalesce(e.first_name, '') || ' ' || coalesce(e.last_name, '') AS full_name,
       CAST(coalesce(atot.meal, 0) AS DECIMAL(17,2)) AS meal_total,
       CAST(coalesce(atot.bonus, 0) AS DECIMAL(17,2)) AS bonus_total,
       CAST(coalesce(d.ded, 0) AS DECIMAL(17,2)) AS deduction_total
FROM employees e LEFT JOIN atot ON atot.fk_employee_id = e.employee_id LEFT JOIN d ON d.fk_employee_id = e.employee_id
"""

ATTENDANCE_COUNTS_SQL = """
SELECT e.employee_id, CAST(count(a.fk_employee_id) AS BIGINT) AS attendance_rows
FROM employees e LEFT JOIN attendance_records a ON a.fk_employee_id = e.employee_id
GROUP BY e.employee_id
"""

PAYROLL_LOG_COUNTS_SQL = """
SELECT p.payroll_id, CAST(count(l.fk_payroll_id) AS BIGINT) AS log_rows
FROM payroll_summary p LEFT JOIN payroll_logs l ON l.fk_payroll_id = p.payroll_id
GROUP BY p.payroll_id
"""

PAYROLL_PERIOD_TOTALS_SQL = """
SELECT CASE grouping(fk_company_id, period_year, period_month) WHEN 0 THEN 'MONTH' WHEN 1 THEN 'YEAR'
         WHEN 3 THEN 'COMPANY' ELSE 'ALL' END AS level,
       fk_company_id AS company_id, period_year, period_month, CAST(count(*) AS BIGINT) AS payroll_rows,
       CAST(sum(gross_salary) AS DECIMAL(25,2)) AS gross_total, CAST(sum(total_tax) AS DECIMAL(25,2)) AS tax_total,
       CAST(sum(net_salary) AS DECIMAL(25,2)) AS net_total
FROM payroll_summary GROUP BY ROLLUP (fk_company_id, period_year, period_month)
"""

# ---------------------------------------------------------------- checks

CHECK_ACTIVE_CONTRACTS_SQL = """
SELECT e.employee_id, e.fk_company_id AS company_id, CAST(count(c.contract_id) AS BIGINT) AS active_contracts
FROM employees e LEFT JOIN employee_contracts c ON c.fk_employee_id = e.employee_id AND c.is_active = 1
GROUP BY e.employee_id, e.fk_company_id HAVING count(c.contract_id) <> 1
"""

CHECK_TAX_SLABS_SQL = """
WITH s AS (
  SELECT fk_company_id AS company_id, rule_id AS slab_id, min_income, max_income,
         lead(rule_id) OVER w AS next_slab_id, lead(min_income) OVER w AS next_min
  FROM pay_rules WHERE rule_kind = 'TAX_SLAB' AND min_income IS NOT NULL
  WINDOW w AS (PARTITION BY fk_company_id ORDER BY min_income, rule_id)
)
SELECT company_id, slab_id, next_slab_id,
       CASE WHEN next_min <= coalesce(max_income, 99999999999) THEN 'OVERLAP'
            WHEN next_min > max_income + 0.01 THEN 'GAP' END AS issue
FROM s WHERE next_slab_id IS NOT NULL
  AND (next_min <= coalesce(max_income, 99999999999) OR next_min > max_income + 0.01)
"""

CHECK_DOMAINS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'attendance_records' AS table_name, attendance_id AS row_id, 'record_month' AS column_name,
         CAST(record_month AS VARCHAR) AS value FROM attendance_records WHERE record_month NOT BETWEEN 1 AND 12
  UNION ALL SELECT 'attendance_records', attendance_id, 'worked_days', CAST(worked_days AS VARCHAR)
    FROM attendance_records WHERE worked_days NOT BETWEEN 0 AND 31
  UNION ALL SELECT 'attendance_records', attendance_id, 'overtime_hours', CAST(overtime_hours AS VARCHAR)
    FROM attendance_records WHERE overtime_hours < 0
  UNION ALL SELECT 'payroll_summary', payroll_id, 'period_month', CAST(period_month AS VARCHAR)
    FROM payroll_summary WHERE period_month NOT BETWEEN 1 AND 12
  UNION ALL SELECT 'employee_contracts', contract_id, 'is_active', CAST(is_active AS VARCHAR)
    FROM employee_contracts WHERE is_active NOT IN (0, 1)
  UNION ALL SELECT 'employees', employee_id, 'children_count', CAST(children_count AS VARCHAR)
    FROM employees WHERE children_count < 0
  UNION ALL SELECT 'employees', employee_id, 'national_id', national_id
    FROM employees WHERE NOT regexp_full_match(national_id, '[0-9]{11}')
  UNION ALL SELECT 'pay_rules', rule_id, 'is_taxable', CAST(is_taxable AS VARCHAR)
    FROM pay_rules WHERE is_taxable NOT IN (0, 1)
  UNION ALL SELECT 'pay_rules', rule_id, 'rate', CAST(rate AS VARCHAR)
    FROM pay_rules WHERE rule_kind = 'STATUTORY_RATE' AND rate NOT BETWEEN 0 AND 1
  UNION ALL SELECT 'pay_rules', rule_id, 'tax_rate', CAST(tax_rate AS VARCHAR)
    FROM pay_rules WHERE rule_kind = 'TAX_SLAB' AND tax_rate NOT BETWEEN 0 AND 100
)
"""

RECONCILE_PAYROLL_SQL = """
WITH a AS (
  SELECT fk_employee_id, year(payment_date) AS y, month(payment_date) AS m, sum(amount) AS exempt
  FROM (SELECT DISTINCT x.emp_allowance_id, x.fk_employee_id, x.amount, x.payment_date
        FROM employee_allowances x
        LEFT JOIN (SELECT rule_id, is_taxable FROM pay_rules WHERE rule_kind = 'ALLOWANCE_TYPE') t
          ON t.rule_id = x.fk_allowance_type_id
        WHERE t.is_taxable IS DISTINCT FROM 1)
  GROUP BY ALL
), d AS (
  SELECT fk_employee_id, year(deduction_date) AS y, month(deduction_date) AS m, sum(amount) AS ded
  FROM (SELECT DISTINCT emp_deduction_id, fk_employee_id, amount, deduction_date FROM employee_deductions)
  GROUP BY ALL
), p AS (
  SELECT p.payroll_id, p.net_salary,
         CAST(p.gross_salary - p.total_tax - coalesce(d.ded, 0) + coalesce(a.exempt, 0) AS DECIMAL(20,2)) AS expected_net
  FROM payroll_summary p
  LEFT JOIN a ON a.fk_employee_id = p.fk_employee_id AND a.y = p.period_year AND a.m = p.period_month
  LEFT JOIN d ON d.fk_employee_id = p.fk_employee_id AND d.y = p.period_year AND d.m = p.period_month
  WHERE p.period_month BETWEEN 1 AND 12
)
SELECT payroll_id, net_salary, expected_net, CAST(net_salary - expected_net AS DECIMAL(21,2)) AS difference
FROM p WHERE abs(net_salary - expected_net) > 0.01
"""

EFFECTIVE_STATUTORY_RATES_SQL = """
WITH cand AS (
  SELECT * FROM pay_rules WHERE rule_kind = 'STATUTORY_RATE' AND effective_date <= TIMESTAMP '2025-12-31 00:00:00'
    AND rule_name IS NOT NULL
), pairs AS (
  SELECT DISTINCT c.company_id, r.rule_name FROM companies c JOIN cand r
    ON r.fk_company_id = c.company_id OR r.fk_company_id IS NULL
), ranked AS (
  SELECT p.company_id, p.rule_name, r.rule_id, r.rate, r.effective_date, r.fk_company_id IS NOT NULL AS from_tenant,
         row_number() OVER (PARTITION BY p.company_id, p.rule_name
                            ORDER BY (r.fk_company_id IS NULL), r.effective_date DESC, r.rule_id DESC) AS rn
  FROM pairs p JOIN cand r ON r.rule_name = p.rule_name
    AND (r.fk_company_id = p.company_id OR r.fk_company_id IS NULL)
)
SELECT company_id, rule_name, rule_id, rate, effective_date, from_tenant FROM ranked WHERE rn = 1
"""

CHECK_TENANT_CONSISTENCY_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'employees' AS child_table, c.employee_id AS child_id, 'departments' AS parent_table,
         c.fk_department_id AS parent_id, c.fk_company_id AS child_company_id, p.fk_company_id AS parent_company_id
  FROM employees c JOIN departments p ON p.department_id = c.fk_department_id
  UNION ALL SELECT 'employees', c.employee_id, 'job_titles', c.fk_job_title_id, c.fk_company_id, p.fk_company_id
  FROM employees c JOIN job_titles p ON p.job_title_id = c.fk_job_title_id
  UNION ALL SELECT 'employee_contracts', c.contract_id, 'employees', c.fk_employee_id, c.fk_company_id, p.fk_company_id
  FROM employee_contracts c JOIN employees p ON p.employee_id = c.fk_employee_id
  UNION ALL SELECT 'attendance_records', c.attendance_id, 'employees', c.fk_employee_id, c.fk_company_id, p.fk_company_id
  FROM attendance_records c JOIN employees p ON p.employee_id = c.fk_employee_id
  UNION ALL SELECT 'employee_allowances', c.emp_allowance_id, 'employees', c.fk_employee_id, c.fk_company_id,
         p.fk_company_id
  FROM employee_allowances c JOIN employees p ON p.employee_id = c.fk_employee_id
  UNION ALL SELECT 'employee_deductions', c.emp_deduction_id, 'employees', c.fk_employee_id, c.fk_company_id,
         p.fk_company_id
  FROM employee_deductions c JOIN employees p ON p.employee_id = c.fk_employee_id
  UNION ALL SELECT 'payroll_summary', c.payroll_id, 'employees', c.fk_employee_id, c.fk_company_id, p.fk_company_id
  FROM payroll_summary c JOIN employees p ON p.employee_id = c.fk_employee_id
  UNION ALL SELECT 'employee_allowances', c.emp_allowance_id, 'pay_rules', c.fk_allowance_type_id, c.fk_company_id,
         p.fk_company_id
  FROM employee_allowances c JOIN pay_rules p ON p.rule_id = c.fk_allowance_type_id
  UNION ALL SELECT 'employee_deductions', c.emp_deduction_id, 'pay_rules', c.fk_deduction_type_id, c.fk_company_id,
         p.fk_company_id
  FROM employee_deductions c JOIN pay_rules p ON p.rule_id = c.fk_deduction_type_id
  UNION ALL SELECT 'payroll_logs', c.log_id, 'payroll_summary', c.fk_payroll_id, c.fk_company_id, p.fk_company_id
  FROM payroll_logs c JOIN payroll_summary p ON p.payroll_id = c.fk_payroll_id
) WHERE child_company_id <> parent_company_id
"""

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CASE WHEN {k} IS NULL THEN 'NULL_KEY' ELSE 'DUPLICATE_KEY' END AS rule, "
    f"{k} AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM {t} GROUP BY {k} "
    f"HAVING {k} IS NULL OR count(*) > 1"
    for t, k in (("companies", "company_id"), ("departments", "department_id"), ("job_titles", "job_title_id"),
                 ("pay_rules", "rule_id"), ("employees", "employee_id"), ("employee_contracts", "contract_id"),
                 ("attendance_records", "attendance_id"), ("employee_allowances", "emp_allowance_id"),
                 ("employee_deductions", "emp_deduction_id"), ("payroll_summary", "payroll_id"),
                 ("payroll_logs", "log_id")))

_FOREIGN_KEYS = (
    [(t, k, "fk_company_id", "companies", "company_id", None) for t, k in (
        ("departments", "department_id"), ("job_titles", "job_title_id"), ("pay_rules", "rule_id"),
        ("employees", "employee_id"), ("employee_contracts", "contract_id"), ("attendance_records", "attendance_id"),
        ("employee_allowances", "emp_allowance_id"), ("employee_deductions", "emp_deduction_id"),
        ("payroll_summary", "payroll_id"), ("payroll_logs", "log_id"))]
    + [("employees", "employee_id", "fk_department_id", "departments", "department_id", None),
       ("employees", "employee_id", "fk_job_title_id", "job_titles", "job_title_id", None)]
    + [(t, k, "fk_employee_id", "employees", "employee_id", None) for t, k in (
        ("employee_contracts", "contract_id"), ("attendance_records", "attendance_id"),
        ("employee_allowances", "emp_allowance_id"), ("employee_deductions", "emp_deduction_id"),
        ("payroll_summary", "payroll_id"))]
    + [("employee_allowances", "emp_allowance_id", "fk_allowance_type_id", "pay_rules", "rule_id", "ALLOWANCE_TYPE"),
       ("employee_deductions", "emp_deduction_id", "fk_deduction_type_id", "pay_rules", "rule_id", "DEDUCTION_TYPE")]
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{t}' AS child_table, '{c}' AS child_column, {k} AS child_id, {c} AS missing_value "
    f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL"
    + (f" AND rule_kind = '{kind}'" if kind else "") + ")"
    for t, k, c, p, pk, kind in _FOREIGN_KEYS)

def _export_sql(table: str) -> str:
    """Rows of one table per tenant, and those with a reference that the tenant's own and the shared rows don't answer."""
    owner = "company_id" if table == "companies" else "fk_company_id"
    lacks = " OR ".join(
        f"(r.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} q WHERE q.{pk} = r.{c} AND (q.fk_company_id = t.company_id"
        + (f" OR q.fk_company_id IS NULL) AND q.rule_kind = '{kind}'" if kind else ")") + "))"
        for child, _, c, p, pk, kind in _FOREIGN_KEYS if child == table and p != "companies") or "false"
    shared = " OR r.fk_company_id IS NULL" if table == "pay_rules" else ""
    return (f"SELECT t.company_id, '{table}' AS table_name, count(*) FILTER (r.present) AS row_count, "
            f"count(*) FILTER (r.present AND ({lacks})) AS outside_refs "
            f"FROM (SELECT DISTINCT company_id FROM companies WHERE company_id IS NOT NULL) t "
            f"LEFT JOIN (SELECT DISTINCT *, true AS present FROM {table}) r ON r.{owner} = t.company_id{shared} GROUP BY t.company_id")


EXPORT_TENANTS_SQL = "\nUNION ALL\n".join(map(_export_sql, (
    "companies", "departments", "job_titles", "pay_rules", "employees", "employee_contracts", "attendance_records",
    "employee_allowances", "employee_deductions", "payroll_summary", "payroll_logs")))

CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS key_name, row_id, group_size FROM ("
    f"SELECT {pk} AS row_id, CAST(count(*) OVER (PARTITION BY {keys}) AS BIGINT) AS group_size FROM {t}) "
    f"WHERE group_size > 1"
    for name, t, pk, keys in (
        ("company_national_id", "employees", "employee_id", "fk_company_id, nullif(national_id, '')"),
        ("company_code", "employees", "employee_id", "fk_company_id, nullif(employee_code, '')"),
        ("attendance_period", "attendance_records", "attendance_id", "fk_employee_id, record_month, record_year"),
        ("payroll_period", "payroll_summary", "payroll_id", "fk_employee_id, period_month, period_year")))

CHECK_DELETE_RESTRICT_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT c.fk_employee_id AS employee_id, '{t}' AS child_table, c.{k} AS child_id FROM {t} c "
    f"WHERE c.fk_employee_id IN (SELECT employee_id FROM employees WHERE employee_id IN "
    f"(SELECT employee_id FROM hr_requests WHERE op = 'DELETE_EMPLOYEE'))"
    for t, k in (("employee_contracts", "contract_id"), ("attendance_records", "attendance_id"),
                 ("employee_allowances", "emp_allowance_id"), ("employee_deductions", "emp_deduction_id"),
                 ("payroll_summary", "payroll_id")))

# ---------------------------------------------------------------- duplicates

_DEDUPE = {
    "dedupe_departments": ("departments", "department_id", "fk_company_id, department_name", "TRUE"),
    "dedupe_job_titles": ("job_titles", "job_title_id", "fk_company_id, title_name", "TRUE"),
    "dedupe_employees": ("employees", "employee_id", "fk_company_id, national_id", "TRUE"),
    "dedupe_contracts": ("employee_contracts", "contract_id", "fk_employee_id, contract_start_date", "TRUE"),
    "dedupe_tax_slabs": ("pay_rules", "rule_id", "fk_company_id, min_income, max_income", "rule_kind = 'TAX_SLAB'"),
    "dedupe_statutory_parameters": ("pay_rules", "rule_id", "fk_company_id, rule_name, effective_date",
                                    "rule_kind = 'STATUTORY_RATE'"),
    "dedupe_allowance_types": ("pay_rules", "rule_id", "fk_company_id, rule_name", "rule_kind = 'ALLOWANCE_TYPE'"),
    "dedupe_deduction_types": ("pay_rules", "rule_id", "fk_company_id, rule_name", "rule_kind = 'DEDUCTION_TYPE'"),
    "dedupe_attendance": ("attendance_records", "attendance_id", "fk_employee_id, record_month, record_year", "TRUE"),
    "dedupe_allowances": ("employee_allowances", "emp_allowance_id",
                          "fk_employee_id, fk_allowance_type_id, payment_date", "TRUE"),
    "dedupe_deductions": ("employee_deductions", "emp_deduction_id",
                          "fk_employee_id, fk_deduction_type_id, deduction_date", "TRUE"),
    "dedupe_payrolls": ("payroll_summary", "payroll_id", "fk_employee_id, period_month, period_year", "TRUE"),
    "dedupe_logs": ("payroll_logs", "log_id", "fk_payroll_id, fk_user_id, action_type, action_timestamp", "TRUE"),
    "dedupe_logs_by_second": ("payroll_logs", "log_id",
                              "fk_payroll_id, fk_user_id, action_type, date_trunc('second', action_timestamp)", "TRUE"),
    "dedupe_companies": ("companies", "company_id", "tax_number", "coalesce(tax_number, '') <> ''"),
    "dedupe_users": ("(SELECT DISTINCT user_id, company_id, name_text AS username FROM hr_requests "
                     "WHERE op = 'ADD_USER' AND user_id IS NOT NULL)", "user_id", "company_id, username", "TRUE"),
}


def _dedupe_sql(source: str, pk: str, key: str, where: str) -> str:
    return (f"SELECT DISTINCT {pk} AS removed_id, kept_id FROM ("
            f"SELECT {pk}, min({pk}) OVER (PARTITION BY {key}) AS kept_id FROM {source} WHERE {where}) "
            f"WHERE {pk} <> kept_id")


DEDUPE_SQL = {name: _dedupe_sql(*spec) for name, spec in _DEDUPE.items()}

# ---------------------------------------------------------------- feed

INGEST_HR_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM hr_requests)
SELECT request_seq, op, received_at, reason IS NULL AS valid, reason FROM (
  SELECT r.*, CASE
    WHEN op IS NULL OR op NOT IN ('ADD_COMPANY', 'ADD_DEPARTMENT', 'ADD_JOB_TITLE', 'ADD_USER', 'ADD_EMPLOYEE',
      'ADD_CONTRACT', 'ADD_PAYROLL', 'AMEND_PAYROLL', 'DELETE_PAYROLL', 'REASSIGN_EMPLOYEE', 'REVISE_CONTRACT',
      'DELETE_EMPLOYEE', 'CORRECT_ATTENDANCE', 'UPSERT_ATTENDANCE', 'POST_ALLOWANCE', 'POST_DEDUCTION',
      'DELETE_ALLOWANCE') THEN 'UNKNOWN_OP'
    WHEN company_id IS NULL THEN 'MISSING_TENANT'
    WHEN op <> 'ADD_COMPANY' AND company_id NOT IN (SELECT company_id FROM companies WHERE company_id IS NOT NULL)
      THEN 'UNKNOWN_TENANT'
    WHEN (op = 'ADD_COMPANY' AND company_id IS NULL) OR (op = 'ADD_DEPARTMENT' AND department_id IS NULL)
      OR (op = 'ADD_JOB_TITLE' AND job_title_id IS NULL) OR (op = 'ADD_USER' AND user_id IS NULL)
      OR (op = 'ADD_EMPLOYEE' AND employee_id IS NULL)
      OR (op = 'ADD_CONTRACT' AND (contract_id IS NULL OR employee_id IS NULL))
      OR (op = 'ADD_PAYROLL' AND (payroll_id IS NULL OR employee_id IS NULL))
      OR (op IN ('AMEND_PAYROLL', 'DELETE_PAYROLL') AND payroll_id IS NULL)
      OR (op IN ('REASSIGN_EMPLOYEE', 'REVISE_CONTRACT', 'DELETE_EMPLOYEE') AND employee_id IS NULL)
      OR (op = 'CORRECT_ATTENDANCE' AND (attendance_id IS NULL OR employee_id IS NULL))
      OR (op = 'UPSERT_ATTENDANCE' AND (employee_id IS NULL OR period_month IS NULL OR period_year IS NULL))
      OR (op IN ('POST_ALLOWANCE', 'DELETE_ALLOWANCE') AND allowance_id IS NULL)
      OR (op = 'POST_ALLOWANCE' AND employee_id IS NULL)
      OR (op = 'POST_DEDUCTION' AND (deduction_id IS NULL OR employee_id IS NULL)) THEN 'MISSING_ARGUMENT'
  END AS reason FROM r)
"""

ASSIGN_IDS_SQL = """
SELECT request_seq, (SELECT coalesce(max(log_id) + 1, 1000) FROM payroll_logs)
       + CAST(dense_rank() OVER (ORDER BY request_seq) AS BIGINT) - 1 AS assigned_id
FROM (SELECT DISTINCT request_seq FROM hr_requests WHERE request_seq IS NOT NULL)
"""

APPLY_DEFAULTS_SQL = """
SELECT DISTINCT request_seq, contract_id, salary_multiplier, CAST(0 AS DECIMAL(15,2)) AS additional_fixed_salary,
       1 AS is_active, CAST(NULL AS TIMESTAMP) AS contract_end_date
FROM hr_requests WHERE op = 'ADD_CONTRACT'
"""

PURGE_ROWS_SQL = """
SELECT payroll_id, fk_employee_id AS employee_id, fk_company_id AS company_id FROM payroll_summary
WHERE period_month = 11 AND period_year = 2025
"""

LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in ("companies", "departments", "job_titles", "pay_rules", "employees", "employee_contracts",
              "attendance_records", "employee_allowances", "employee_deductions", "payroll_summary",
              "payroll_logs", "hr_requests"))


# ---------------------------------------------------------------- change feed


def _requests(op: str) -> str:
    return f"r AS (SELECT DISTINCT * FROM hr_requests WHERE op = '{op}')"


def _in(col: str, table: str, key: str, where: str = "TRUE") -> str:
    return f"coalesce({col} IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL AND {where}), FALSE)"


def _earlier(*keys: str) -> str:
    return f"request_seq > min(request_seq) OVER (PARTITION BY {', '.join(keys)})"


def _outcome(checks: list[tuple[str, str]]) -> str:
    return "CASE " + " ".join(f"WHEN coalesce({c}, FALSE) THEN '{label}'" for label, c in checks) + \
        " ELSE 'ACCEPTED' END"


def _blank(col: str) -> str:
    return f"coalesce({col}, '') = ''"


ADD_COMPANIES_SQL = f"""
WITH {_requests('ADD_COMPANY')},
k AS (SELECT *, {_in('company_id', 'companies', 'company_id')} OR {_earlier('company_id')} AS dup FROM r)
SELECT request_seq, company_id, name_text AS company_name, email AS contact_email, {_outcome([
    ('MISSING_KEY', 'company_id IS NULL'), ('DUPLICATE_KEY', 'dup'), ('NULL_VALUE', _blank('name_text')),
    ('TOO_LONG', 'strlen(name_text) > 150 OR strlen(email) > 100')])} AS outcome
FROM k
"""

ADD_DEPARTMENTS_SQL = f"""
WITH {_requests('ADD_DEPARTMENT')},
k AS (SELECT *, {_in('department_id', 'departments', 'department_id')} OR {_earlier('department_id')} AS dup FROM r)
SELECT request_seq, department_id, company_id, name_text AS department_name, {_outcome([
    ('MISSING_KEY', 'department_id IS NULL'), ('DUPLICATE_KEY', 'dup'),
    ('NULL_VALUE', 'company_id IS NULL OR ' + _blank('name_text')), ('TOO_LONG', 'strlen(name_text) > 100'),
    ('UNKNOWN_PARENT', 'NOT ' + _in('company_id', 'companies', 'company_id'))])} AS outcome
FROM k
"""

ADD_JOB_TITLES_SQL = f"""
WITH {_requests('ADD_JOB_TITLE')},
k AS (SELECT *, {_in('job_title_id', 'job_titles', 'job_title_id')} OR {_earlier('job_title_id')} AS dup FROM r)
SELECT request_seq, job_title_id, company_id, name_text AS title_name, amount AS min_base_salary, {_outcome([
    ('MISSING_KEY', 'job_title_id IS NULL'), ('DUPLICATE_KEY', 'dup'),
    ('NULL_VALUE', 'company_id IS NULL OR ' + _blank('name_text')), ('TOO_LONG', 'strlen(name_text) > 100'),
    ('UNKNOWN_PARENT', 'NOT ' + _in('company_id', 'companies', 'company_id'))])} AS outcome
FROM k
"""

ADD_USERS_SQL = f"""
WITH {_requests('ADD_USER')},
k AS (SELECT *, {_earlier('user_id')} AS dup FROM r)
SELECT request_seq, user_id, company_id, name_text AS username, 'HASHED_PWD' AS password_hash, email, role, {_outcome([
    ('MISSING_KEY', 'user_id IS NULL'), ('DUPLICATE_KEY', 'dup'),
    ('NULL_VALUE', 'company_id IS NULL OR ' + _blank('name_text')),
    ('TOO_LONG', 'strlen(name_text) > 50 OR strlen(email) > 100 OR strlen(role) > 30'),
    ('UNKNOWN_PARENT', 'NOT ' + _in('company_id', 'companies', 'company_id'))])} AS outcome
FROM k
"""

_ADD_EMPLOYEES_CTE = f"""
WITH {_requests('ADD_EMPLOYEE')},
k AS (SELECT *, {_in('employee_id', 'employees', 'employee_id')} OR {_earlier('employee_id')} AS dup,
        EXISTS (SELECT 1 FROM employees e WHERE e.fk_company_id IS NOT DISTINCT FROM r.company_id
                AND nullif(e.national_id, '') IS NOT DISTINCT FROM nullif(r.national_id, ''))
        OR {_earlier('company_id', "nullif(national_id, '')")} AS nid_dup
      FROM r),
hires AS (
  SELECT *, {_outcome([
    ('MISSING_KEY', 'employee_id IS NULL'), ('DUPLICATE_KEY', 'dup'),
    ('NULL_VALUE', 'company_id IS NULL OR department_id IS NULL OR job_title_id IS NULL OR '
     + _blank('first_name') + ' OR ' + _blank('last_name')),
    ('TOO_LONG', 'strlen(first_name) > 50 OR strlen(last_name) > 50 OR strlen(national_id) > 11'),
    ('UNKNOWN_PARENT', 'NOT ' + _in('company_id', 'companies', 'company_id') + ' OR NOT '
     + _in('department_id', 'departments', 'department_id') + ' OR NOT '
     + _in('job_title_id', 'job_titles', 'job_title_id')),
    ('DUPLICATE_NATIONAL_ID', 'nid_dup')])} AS outcome
  FROM k)
"""

ADD_EMPLOYEES_SQL = _ADD_EMPLOYEES_CTE + """
SELECT request_seq, employee_id, company_id, department_id, job_title_id, 'EMP' || CAST(employee_id AS VARCHAR)
       AS employee_code, national_id, first_name, last_name, received_at AS hire_date, 0 AS children_count, outcome
FROM hires
"""

OPEN_ATTENDANCE_SQL = _ADD_EMPLOYEES_CTE + """
SELECT request_seq,
       (SELECT coalesce(max(attendance_id) + 1, 10000) FROM attendance_records)
         + row_number() OVER (ORDER BY request_seq) - 1 AS attendance_id,
       employee_id, company_id, CAST(month(received_at) AS INTEGER) AS record_month,
       CAST(year(received_at) AS INTEGER) AS record_year, CAST(0 AS DECIMAL(4,1)) AS worked_days,
       CAST(0 AS DECIMAL(5,1)) AS overtime_hours
FROM hires WHERE outcome = 'ACCEPTED'
"""

ADD_CONTRACTS_SQL = f"""
WITH {_requests('ADD_CONTRACT')},
k AS (SELECT *, {_in('contract_id', 'employee_contracts', 'contract_id')} OR {_earlier('contract_id')} AS dup FROM r)
SELECT request_seq, contract_id, employee_id, company_id, salary_multiplier,
       CAST(0 AS DECIMAL(15,2)) AS additional_fixed_salary, received_at AS contract_start_date, 1 AS is_active, {_outcome([
    ('MISSING_KEY', 'contract_id IS NULL'), ('DUPLICATE_KEY', 'dup'),
    ('NULL_VALUE', 'employee_id IS NULL OR company_id IS NULL'),
    ('UNKNOWN_PARENT', 'NOT ' + _in('employee_id', 'employees', 'employee_id') + ' OR NOT '
     + _in('company_id', 'companies', 'company_id'))])} AS outcome
FROM k
"""

_ADD_PAYROLLS_CTE = f"""
{_requests('ADD_PAYROLL')},
ka AS (SELECT *, {_in('payroll_id', 'payroll_summary', 'payroll_id')} OR {_earlier('payroll_id')} AS dup,
         EXISTS (SELECT 1 FROM payroll_summary p WHERE p.fk_employee_id = r.employee_id
                 AND p.period_month = r.period_month AND p.period_year = r.period_year)
         OR {_earlier('employee_id', 'period_month', 'period_year')} AS period_dup
       FROM r),
adds AS (
  SELECT *, {_outcome([
    ('MISSING_KEY', 'payroll_id IS NULL'), ('DUPLICATE_KEY', 'dup'),
    ('NULL_VALUE', 'employee_id IS NULL OR company_id IS NULL OR period_month IS NULL OR period_year IS NULL '
     'OR gross_salary IS NULL OR net_salary IS NULL OR total_tax IS NULL'),
    ('TOO_LONG', 'strlen(payment_status) > 30'),
    ('UNKNOWN_PARENT', 'NOT ' + _in('employee_id', 'employees', 'employee_id') + ' OR NOT '
     + _in('company_id', 'companies', 'company_id')),
    ('DUPLICATE_PERIOD', 'period_dup')])} AS outcome
  FROM ka)
"""

ADD_PAYROLLS_SQL = "WITH " + _ADD_PAYROLLS_CTE + """
SELECT request_seq, payroll_id, employee_id, company_id, period_month, period_year, gross_salary, net_salary,
       total_tax, payment_status, received_at AS payment_date, outcome
FROM adds
"""


def _post_sql(op: str, new_id: str, table: str, key: str, kind: str, skip: bool, cols: str) -> str:
    checks = [('MISSING_KEY', f'{new_id} IS NULL'), ('DUPLICATE_KEY', 'dup'),
              ('NULL_VALUE', 'employee_id IS NULL OR company_id IS NULL OR type_id IS NULL OR amount IS NULL '
               'OR entry_date IS NULL')]
    if skip:
        checks.append(('SKIPPED', 'amount <= 0'))
    checks.append(('UNKNOWN_PARENT', 'NOT ' + _in('employee_id', 'employees', 'employee_id') + ' OR NOT '
                   + _in('company_id', 'companies', 'company_id') + ' OR NOT '
                   + _in('type_id', 'pay_rules', 'rule_id', f"rule_kind = '{kind}'")))
    return f"""
WITH {_requests(op)},
k AS (SELECT *, {_in(new_id, table, key)} OR {_earlier(new_id)} AS dup FROM r)
SELECT {cols}, {_outcome(checks)} AS outcome FROM k
"""


POST_ALLOWANCES_SQL = _post_sql(
    "POST_ALLOWANCE", "allowance_id", "employee_allowances", "emp_allowance_id", "ALLOWANCE_TYPE", False,
    "request_seq, allowance_id AS emp_allowance_id, employee_id, company_id, type_id AS allowance_type_id, amount, "
    "entry_date AS payment_date")

POST_DEDUCTIONS_SQL = _post_sql(
    "POST_DEDUCTION", "deduction_id", "employee_deductions", "emp_deduction_id", "DEDUCTION_TYPE", True,
    "request_seq, deduction_id AS emp_deduction_id, employee_id, company_id, type_id AS deduction_type_id, amount, "
    "entry_date AS deduction_date")

REASSIGN_EMPLOYEES_SQL = f"""
WITH {_requests('REASSIGN_EMPLOYEE')}
SELECT request_seq, employee_id, department_id, job_title_id, {_outcome([
    ('-20001', 'NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = r.employee_id '
               'AND e.fk_company_id = r.company_id)'),
    ('NULL_VALUE', 'department_id IS NULL OR job_title_id IS NULL'),
    ('UNKNOWN_PARENT', 'NOT ' + _in('department_id', 'departments', 'department_id') + ' OR NOT '
     + _in('job_title_id', 'job_titles', 'job_title_id'))])} AS outcome
FROM r
"""

REVISE_CONTRACTS_SQL = f"""
WITH {_requests('REVISE_CONTRACT')},
k AS (SELECT r.*, (SELECT count(*) FROM employee_contracts c WHERE c.fk_employee_id = r.employee_id
                   AND c.fk_company_id = r.company_id AND c.is_active = 1) AS n FROM r)
SELECT request_seq, employee_id, CAST(CASE WHEN n > 0 THEN n ELSE 0 END AS BIGINT) AS contracts_updated,
       salary_multiplier, amount AS additional_fixed_salary,
       CASE WHEN n = 0 THEN '-20002' ELSE 'ACCEPTED' END AS outcome
FROM k
"""

CORRECT_ATTENDANCE_SQL = f"""
WITH {_requests('CORRECT_ATTENDANCE')}
SELECT request_seq, attendance_id, worked_days, overtime_hours, {_outcome([
    ('-20003', 'NOT EXISTS (SELECT 1 FROM attendance_records a WHERE a.attendance_id = r.attendance_id '
               'AND a.fk_employee_id = r.employee_id AND a.fk_company_id = r.company_id)')])} AS outcome
FROM r
"""

DELETE_ALLOWANCES_SQL = f"""
WITH {_requests('DELETE_ALLOWANCE')},
k AS (SELECT r.*, (SELECT count(*) FROM employee_allowances a WHERE a.emp_allowance_id = r.allowance_id
                   AND a.fk_company_id = r.company_id) AS n FROM r),
f AS (SELECT *, n > 0 AND request_seq = min(CASE WHEN n > 0 THEN request_seq END)
                OVER (PARTITION BY allowance_id) AS take FROM k)
SELECT request_seq, allowance_id, CASE WHEN take THEN 'ACCEPTED' ELSE '-20005' END AS outcome,
       CAST(CASE WHEN take THEN n ELSE 0 END AS BIGINT) AS removed_rows
FROM f
"""

_DELETE_PAYROLLS_CTE = f"""
{_requests('DELETE_PAYROLL')},
kd AS (SELECT r.*, EXISTS (SELECT 1 FROM payroll_summary p WHERE p.payroll_id = r.payroll_id
                          AND p.fk_company_id = r.company_id) AS matched,
              (SELECT count(*) FROM payroll_logs l WHERE l.fk_payroll_id = r.payroll_id
               AND l.fk_company_id = r.company_id) AS nl FROM r),
dels AS (SELECT *, matched AND request_seq = min(CASE WHEN matched THEN request_seq END)
                   OVER (PARTITION BY payroll_id) AS take FROM kd)
"""

DELETE_PAYROLLS_SQL = "WITH " + _DELETE_PAYROLLS_CTE + """
SELECT request_seq, payroll_id, CASE WHEN take THEN 'ACCEPTED' ELSE '-20006' END AS outcome,
       CAST(CASE WHEN take THEN nl ELSE 0 END AS BIGINT) AS removed_logs
FROM dels
"""

_CHILD_TABLES = ("employee_contracts", "attendance_records", "employee_allowances", "employee_deductions",
                 "payroll_summary")

DELETE_EMPLOYEES_SQL = f"""
WITH {_requests('DELETE_EMPLOYEE')},
k AS (
  SELECT r.*,
    EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = r.employee_id AND e.fk_company_id = r.company_id)
      AS matched,
    EXISTS (SELECT 1 FROM ({' UNION ALL '.join(f'SELECT fk_employee_id, fk_company_id FROM {t}' for t in _CHILD_TABLES)}) c
            JOIN employees e ON e.employee_id = c.fk_employee_id
            WHERE c.fk_employee_id = r.employee_id AND c.fk_company_id <> e.fk_company_id) AS elsewhere,
    {', '.join(f'(SELECT count(*) FROM {t} c WHERE c.fk_employee_id = r.employee_id AND c.fk_company_id = r.company_id) AS n_{t}' for t in _CHILD_TABLES)},
    (SELECT count(*) FROM payroll_logs l WHERE l.fk_payroll_id IN (
       SELECT payroll_id FROM payroll_summary p WHERE p.fk_employee_id = r.employee_id
       AND p.fk_company_id = r.company_id)) AS n_logs
  FROM r),
f AS (SELECT *, matched AND NOT elsewhere AND request_seq = min(CASE WHEN matched AND NOT elsewhere
        THEN request_seq END) OVER (PARTITION BY employee_id) AS take FROM k)
SELECT request_seq, employee_id,
       CASE WHEN matched AND elsewhere THEN 'CHILD_EXISTS' WHEN NOT take THEN '-20004' ELSE 'ACCEPTED' END AS outcome,
       {', '.join(f'CAST(CASE WHEN take THEN n_{t} ELSE 0 END AS BIGINT) AS {name}' for t, name in zip(_CHILD_TABLES, ('removed_contracts', 'removed_attendance', 'removed_allowances', 'removed_deductions', 'removed_payrolls')))},
       CAST(CASE WHEN take THEN n_logs ELSE 0 END AS BIGINT) AS removed_logs
FROM f
"""

_AMEND_CTE = f"""
{_requests('AMEND_PAYROLL')},
ks AS (SELECT r.*, p.payroll_id IS NOT NULL AS found, p.fk_company_id AS stored_company_id,
              p.gross_salary AS s_gross, p.net_salary AS s_net, p.total_tax AS s_tax, p.payment_status AS s_status
       FROM r LEFT JOIN payroll_summary p ON p.payroll_id = r.payroll_id),
amends AS (
  SELECT request_seq, payroll_id, received_at, acting_user_id, stored_company_id,
    CASE WHEN found THEN coalesce(last_value(gross_salary IGNORE NULLS) OVER w, s_gross) END AS gross_salary,
    CASE WHEN found THEN coalesce(last_value(net_salary IGNORE NULLS) OVER w, s_net) END AS net_salary,
    CASE WHEN found THEN coalesce(last_value(total_tax IGNORE NULLS) OVER w, s_tax) END AS total_tax,
    CASE WHEN found THEN coalesce(last_value(payment_status IGNORE NULLS) OVER w, s_status) END AS payment_status,
    CASE WHEN found THEN 'ACCEPTED' ELSE 'NOT_FOUND' END AS outcome
  FROM ks WINDOW w AS (PARTITION BY payroll_id ORDER BY request_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

AMEND_PAYROLLS_SQL = "WITH " + _AMEND_CTE + """
SELECT request_seq, payroll_id, gross_salary, net_salary, total_tax, payment_status, outcome FROM amends
"""


def _audit_sql(user: str) -> str:
    return "WITH " + _ADD_PAYROLLS_CTE + ", " + _AMEND_CTE.replace("r AS (", "r2 AS (").replace(
        "FROM r LEFT JOIN", "FROM r2 r LEFT JOIN") + ", " + _DELETE_PAYROLLS_CTE.replace(
        "r AS (", "r3 AS (").replace("FROM r)", "FROM r3 r)") + f""",
events AS (
  SELECT request_seq, payroll_id, company_id, acting_user_id, 'INSERT - YENI BORDRO HESAPLANDI' AS action_type,
         received_at FROM adds WHERE outcome = 'ACCEPTED'
  UNION ALL
  SELECT request_seq, payroll_id, stored_company_id, acting_user_id, 'UPDATE - BORDRO RAKAMLARI DEGISTIRILDI',
         received_at FROM amends WHERE outcome = 'ACCEPTED'
  UNION ALL
  SELECT request_seq, payroll_id, company_id, acting_user_id, 'DELETE - BORDRO IPTAL EDILDI', received_at
  FROM dels WHERE take)
SELECT request_seq, (SELECT coalesce(max(log_id) + 1, 1000) FROM payroll_logs)
         + row_number() OVER (ORDER BY request_seq) - 1 AS log_id,
       payroll_id, company_id, {user} AS user_id, action_type, received_at AS action_timestamp
FROM events
"""


AUDIT_PAYROLL_CHANGES_SQL = _audit_sql("CAST(NULL AS BIGINT)")
AUDIT_PAYROLL_CHANGES_BY_USER_SQL = _audit_sql("acting_user_id")

UPSERT_ATTENDANCE_SQL = f"""
WITH {_requests('UPSERT_ATTENDANCE')},
s AS (SELECT fk_employee_id, record_month, record_year, count(*) AS n FROM attendance_records GROUP BY ALL),
k AS (SELECT r.*, s.n AS matched, {_in('r.employee_id', 'employees', 'employee_id')} AS emp
      FROM r LEFT JOIN s ON s.fk_employee_id = r.employee_id AND s.record_month = r.period_month
                        AND s.record_year = r.period_year),
f AS (SELECT *, min(CASE WHEN matched IS NULL AND company_id IS NOT NULL AND employee_id IS NOT NULL
                         AND period_month IS NOT NULL AND period_year IS NOT NULL AND emp THEN request_seq END)
                OVER (PARTITION BY employee_id, period_month, period_year) AS first_insert FROM k),
o AS (SELECT *, CASE WHEN employee_id IS NULL OR period_month IS NULL OR period_year IS NULL THEN 'NULL_VALUE'
                     WHEN NOT emp THEN 'UNKNOWN_PARENT'
                     WHEN matched IS NULL AND (first_insert IS NULL OR request_seq < first_insert) THEN 'NULL_TENANT'
                     ELSE 'ACCEPTED' END AS outcome FROM f),
a AS (SELECT employee_id, period_month, period_year,
             arg_max({{'w': worked_days, 'o': overtime_hours}}, request_seq) AS v, max(matched) AS matched
      FROM o WHERE outcome = 'ACCEPTED' GROUP BY ALL)
SELECT employee_id, period_month AS record_month, period_year AS record_year, v.w AS worked_days,
       v.o AS overtime_hours, matched IS NULL AS inserted, CAST(coalesce(matched, 0) AS BIGINT) AS matched_rows
FROM a
"""

OPEN_ATTENDANCE_HIRE_MONTH_SQL = """
WITH e AS (
  SELECT employee_id, fk_company_id AS company_id, CAST(month(hire_date) AS INTEGER) AS record_month,
         CAST(year(hire_date) AS INTEGER) AS record_year
  FROM employees WHERE year(hire_date) = 2025),
m AS (SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM attendance_records a WHERE a.fk_employee_id = e.employee_id
        AND a.record_month = e.record_month AND a.record_year = e.record_year))
SELECT (SELECT coalesce(max(attendance_id) + 1, 10000) FROM attendance_records)
         + dense_rank() OVER (ORDER BY employee_id) - 1 AS attendance_id,
       employee_id, company_id, record_month, record_year, CAST(0 AS DECIMAL(4,1)) AS worked_days,
       CAST(0 AS DECIMAL(5,1)) AS overtime_hours
FROM m
"""

LOAD_PAY_RULES_SQL = """
SELECT rule_id, rule_kind,
  CASE rule_kind WHEN 'TAX_SLAB' THEN 'tax_slabs' WHEN 'STATUTORY_RATE' THEN 'statutory_parameters'
                 WHEN 'ALLOWANCE_TYPE' THEN 'allowance_types' WHEN 'DEDUCTION_TYPE' THEN 'deduction_types' END
    AS target_table,
  CASE WHEN rule_kind IS NULL OR rule_kind NOT IN ('TAX_SLAB', 'STATUTORY_RATE', 'ALLOWANCE_TYPE', 'DEDUCTION_TYPE')
         THEN 'UNKNOWN_KIND'
       WHEN (rule_kind = 'TAX_SLAB' AND (min_income IS NULL OR tax_rate IS NULL))
         OR (rule_kind = 'STATUTORY_RATE' AND (coalesce(rule_name, '') = '' OR rate IS NULL OR effective_date IS NULL))
         OR (rule_kind IN ('ALLOWANCE_TYPE', 'DEDUCTION_TYPE') AND (fk_company_id IS NULL OR coalesce(rule_name, '') = ''))
         THEN 'NULL_VALUE'
       WHEN strlen(rule_name) > 100 THEN 'TOO_LONG'
       WHEN fk_company_id IS NOT NULL AND fk_company_id NOT IN (SELECT company_id FROM companies
                                                                WHERE company_id IS NOT NULL) THEN 'UNKNOWN_PARENT'
  END AS violation
FROM pay_rules
"""

PAYROLL_RERUN_PERIOD_SQL = pay_calculation(11, 2025, count_paid=False) + """
SELECT employee_id, company_id, 11 AS period_month, 2025 AS period_year,
       CAST(gross AS DECIMAL(15,2)) AS gross_salary, CAST(total_tax AS DECIMAL(15,2)) AS total_tax,
       CAST(net AS DECIMAL(15,2)) AS net_salary, 'PAID' AS payment_status,
       TIMESTAMP '2026-01-02 10:00:00' AS payment_date
FROM calc WHERE reason IS NULL
"""


def _column_checks_sql() -> str:
    from paygrid.sources.schemas import MAX_BYTES, MAX_DIGITS, NOT_NULL, SCHEMAS, STORED_TABLES
    parts = []
    for t in STORED_TABLES:
        pk = SCHEMAS[t].fieldNames()[0]
        for c in NOT_NULL[t]:
            cond = f"{c} IS NULL OR {c} = ''" if SCHEMAS[t][c].dataType.simpleString() == "string" else f"{c} IS NULL"
            parts.append(f"SELECT '{t}' AS table_name, {pk} AS row_id, '{c}' AS column_name, 'NOT_NULL' AS rule "
                         f"FROM {t} WHERE {cond}")
        for c, n in MAX_BYTES[t]:
            parts.append(f"SELECT '{t}', {pk}, '{c}', 'TOO_LONG' FROM {t} WHERE strlen({c}) > {n}")
        for c, n in MAX_DIGITS.get(t, ()):
            parts.append(f"SELECT '{t}', {pk}, '{c}', 'TOO_MANY_DIGITS' FROM {t} WHERE abs({c}) >= {10 ** n}")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


CHECK_COLUMNS_SQL = _column_checks_sql()

FEED_SQL = {
    "add_companies": ADD_COMPANIES_SQL,
    "add_departments": ADD_DEPARTMENTS_SQL,
    "add_job_titles": ADD_JOB_TITLES_SQL,
    "add_users": ADD_USERS_SQL,
    "add_employees": ADD_EMPLOYEES_SQL,
    "add_contracts": ADD_CONTRACTS_SQL,
    "add_payrolls": ADD_PAYROLLS_SQL,
    "post_allowances": POST_ALLOWANCES_SQL,
    "post_deductions": POST_DEDUCTIONS_SQL,
    "reassign_employees": REASSIGN_EMPLOYEES_SQL,
    "revise_contracts": REVISE_CONTRACTS_SQL,
    "correct_attendance": CORRECT_ATTENDANCE_SQL,
    "delete_allowances": DELETE_ALLOWANCES_SQL,
    "delete_payrolls": DELETE_PAYROLLS_SQL,
    "delete_employees": DELETE_EMPLOYEES_SQL,
    "amend_payrolls": AMEND_PAYROLLS_SQL,
    "upsert_attendance": UPSERT_ATTENDANCE_SQL,
    "open_attendance": OPEN_ATTENDANCE_SQL,
    "open_attendance_stream": OPEN_ATTENDANCE_SQL,
    "audit_payroll_changes": AUDIT_PAYROLL_CHANGES_SQL,
    "audit_payroll_changes_by_user": AUDIT_PAYROLL_CHANGES_BY_USER_SQL,
    "audit_payroll_changes_stream": AUDIT_PAYROLL_CHANGES_SQL,
    "open_attendance_hire_month": OPEN_ATTENDANCE_HIRE_MONTH_SQL,
    "load_pay_rules": LOAD_PAY_RULES_SQL,
    "payroll_rerun_period": PAYROLL_RERUN_PERIOD_SQL,
    "check_columns": CHECK_COLUMNS_SQL,
}


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL stating its result."""
    out = {
        "payroll_run": PAYROLL_RUN_SQL,
        "payroll_run_rejects": PAYROLL_RUN_REJECTS_SQL,
        "payslip_detail": PAYSLIP_DETAIL_SQL,
        "net_pay": NET_PAY_SQL,
        "base_salary": BASE_SALARY_SQL,
        "contract_salary": CONTRACT_SALARY_SQL,
        "gross_pay": GROSS_PAY_SQL,
        "tax_bracket": TAX_BRACKET_SQL,
        "income_tax": INCOME_TAX_SQL,
        "statutory_contribution": STATUTORY_CONTRIBUTION_SQL,
        "employee_report": EMPLOYEE_REPORT_SQL,
        "employee_report_with_inactive": EMPLOYEE_REPORT_WITH_INACTIVE_SQL,
        "monthly_payroll_report": MONTHLY_PAYROLL_REPORT_SQL,
        "payroll_history": PAYROLL_HISTORY_SQL,
        "payroll_register": PAYROLL_REGISTER_SQL,
        "audit_trail": AUDIT_TRAIL_SQL,
        "pay_component_breakdown": PAY_COMPONENT_BREAKDOWN_SQL,
        "attendance_counts": ATTENDANCE_COUNTS_SQL,
        "payroll_log_counts": PAYROLL_LOG_COUNTS_SQL,
        "payroll_period_totals": PAYROLL_PERIOD_TOTALS_SQL,
        "check_active_contracts": CHECK_ACTIVE_CONTRACTS_SQL,
        "check_tax_slabs": CHECK_TAX_SLABS_SQL,
        "check_domains": CHECK_DOMAINS_SQL,
        "reconcile_payroll": RECONCILE_PAYROLL_SQL,
        "effective_statutory_rates": EFFECTIVE_STATUTORY_RATES_SQL,
        "check_tenant_consistency": CHECK_TENANT_CONSISTENCY_SQL,
        "check_primary_keys": CHECK_PRIMARY_KEYS_SQL,
        "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
        "check_unique_keys": CHECK_UNIQUE_KEYS_SQL,
        "export_tenants": EXPORT_TENANTS_SQL,
        "check_delete_restrict": CHECK_DELETE_RESTRICT_SQL,
        "ingest_hr_requests": INGEST_HR_REQUESTS_SQL,
        "ingest_hr_requests_stream": INGEST_HR_REQUESTS_SQL,
        "assign_ids": ASSIGN_IDS_SQL,
        "apply_defaults": APPLY_DEFAULTS_SQL,
        "purge_rows": PURGE_ROWS_SQL,
        "load_tables": LOAD_TABLES_SQL,
    }
    out.update(DEDUPE_SQL)
    out.update(FEED_SQL)
    return out

"""Gross-to-net pay for one month, for every employee of every tenant at once.

contract_salary = base * multiplier + coalesce(fixed extra, 0)
gross           = contract_salary + taxable allowances of the month
income_tax      = gross * bracket rate / 100   (one flat rate, the bracket holding gross)
statutory_cut   = gross * sum of contribution rates in force at month end
net             = gross - income_tax - statutory_cut - deductions + exempt allowances

Nothing is rounded until gross, total tax and net are stored, each on its own.
All large inputs are reduced to one row per employee before they meet, so the
big shuffles are all on employee id. Tax brackets are joined by income range.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrid.functions import cents, money_lit, ts_lit
from paygrid.functions.columns import month_window, period_month_end
from paygrid.operators.joins import has_key, lookup_join
from paygrid.sources.schemas import OPEN_BRACKET_CAP

# Internal precision: gross keeps 6 decimals; taxes and net keep 10. These
# widths keep every product exact (Spark drops scale past 38 digits).
GROSS = "decimal(24,6)"
SUMS = "decimal(17,2)"
RATE_SUM = "decimal(7,4)"


def PERCENT():
    return money_lit("0.01", 2, 2)


def ZERO():
    return money_lit("0", 17, 2)


@dataclass(frozen=True)
class PayPeriod:
    month: int
    year: int

    def __post_init__(self):
        if self.month is None or self.year is None:
            raise ValueError("a pay period needs a month and a year")
        month_window(self.month, self.year)

    @property
    def start(self) -> dt.datetime:
        return month_window(self.month, self.year)[0]

    @property
    def end(self) -> dt.datetime:
        return month_window(self.month, self.year)[1]

    @property
    def rate_cutoff(self) -> dt.datetime:
        """Contribution rates count when effective by midnight starting the month's last day."""
        return period_month_end(self.month, self.year)

    def contains(self, col: str):
        return (F.col(col) >= ts_lit(self.start)) & (F.col(col) < ts_lit(self.end))


def rules_of(pay_rules: DataFrame, kind: str) -> DataFrame:
    return pay_rules.where(F.col("rule_kind") == F.lit(kind))


# ---------------------------------------------------------------- base and contract

def base_salary(employees: DataFrame, job_titles: DataFrame) -> DataFrame:
    """Each employee with the base pay of their job title, matched on id whatever its tenant."""
    emp = employees.select(
        "employee_id", F.col("fk_company_id").alias("company_id"), "first_name", "last_name",
        F.col("fk_job_title_id").alias("job_title_id"))
    titles = job_titles.select(
        F.col("job_title_id").alias("_tid"), F.col("min_base_salary").alias("base_salary"),
        F.lit(True).alias("title_found"))
    out = lookup_join(emp, titles, [("job_title_id", "_tid")], "left")
    return out.select(
        "employee_id", "company_id", "first_name", "last_name", "job_title_id",
        F.coalesce("title_found", F.lit(False)).alias("title_found"), "base_salary")


def active_contract(contracts: DataFrame) -> DataFrame:
    """The lowest-id contract with is_active exactly 1, per employee; its dates are ignored."""
    return (contracts.where(F.col("is_active") == F.lit(1))
            .groupBy("fk_employee_id")
            .agg(F.min(F.struct("contract_id", "salary_multiplier", "additional_fixed_salary")).alias("_c"))
            .select(F.col("fk_employee_id").alias("_ceid"), "_c.contract_id", "_c.salary_multiplier",
                    F.coalesce("_c.additional_fixed_salary", money_lit("0")).alias("additional_fixed")))


def with_contract_salary(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "contract_salary",
        (F.col("base_salary") * F.col("salary_multiplier") + F.col("additional_fixed")).cast(GROSS))


def contract_salary(employees: DataFrame, job_titles: DataFrame, contracts: DataFrame) -> DataFrame:
    base = base_salary(employees, job_titles)
    c = active_contract(contracts)
    out = with_contract_salary(base.join(c, base["employee_id"] == c["_ceid"], "inner"))
    return out.select("employee_id", "contract_id", "base_salary", "salary_multiplier", "additional_fixed",
                      F.col("contract_salary").cast("decimal(38,6)").alias("contract_salary"))


# ---------------------------------------------------------------- ledger of the month

def typed_allowances(allowances: DataFrame, pay_rules: DataFrame, *by: str) -> DataFrame:
    """Allowance rows, one per id and values of ``by``, with the type's taxable flag and name."""
    rows = allowances.select("emp_allowance_id", "fk_employee_id", "fk_allowance_type_id", "amount", *by)
    types = rules_of(pay_rules, "ALLOWANCE_TYPE").select(
        F.col("rule_id").alias("_tid"), F.col("is_taxable").alias("_taxable"), F.col("rule_name").alias("_tname"))
    typed = lookup_join(rows, types, [("fk_allowance_type_id", "_tid")], "left")
    return (typed.groupBy("fk_employee_id", "emp_allowance_id", *by)
            .agg(F.max("amount").alias("amount"),
                 F.max(F.coalesce(F.col("_taxable") == F.lit(1), F.lit(False))).alias("taxable"),
                 F.max("_tname").alias("type_name")))


def allowance_month(allowances: DataFrame, pay_rules: DataFrame, period: PayPeriod) -> DataFrame:
    """The month's allowance rows, one per id, with the type's taxable flag and name."""
    return typed_allowances(allowances.where(period.contains("payment_date")), pay_rules)


def allowance_sums() -> list[Column]:
    """Taxable and exempt sums of typed allowance rows."""
    return [F.sum(F.when(F.col("taxable"), F.col("amount"))).cast(SUMS).alias("taxable_allowances"),
            F.sum(F.when(~F.col("taxable"), F.col("amount"))).cast(SUMS).alias("exempt_allowances")]


def allowance_totals(allowances: DataFrame, pay_rules: DataFrame, period: PayPeriod) -> DataFrame:
    """Taxable and exempt allowance sums per employee for the month."""
    rows = allowance_month(allowances, pay_rules, period)
    return rows.groupBy(F.col("fk_employee_id").alias("_aeid")).agg(*allowance_sums())


def deduction_totals(deductions: DataFrame, period: PayPeriod) -> DataFrame:
    """Deduction sums per employee for the month; a row delivered twice counts once."""
    rows = deductions.where(period.contains("deduction_date"))
    per_id = rows.groupBy("fk_employee_id", "emp_deduction_id").agg(F.max("amount").alias("amount"))
    return per_id.groupBy(F.col("fk_employee_id").alias("_deid")).agg(
        F.sum("amount").cast(SUMS).alias("deductions"))


def gross_pay(employees, job_titles, contracts, allowances, pay_rules, period: PayPeriod) -> DataFrame:
    """Per employee: base, contract and allowance figures and gross (NULL without a contract salary)."""
    base = base_salary(employees, job_titles)
    c = active_contract(contracts)
    a = allowance_totals(allowances, pay_rules, period)
    df = base.join(c, base["employee_id"] == c["_ceid"], "left").drop("_ceid")
    df = df.join(a, df["employee_id"] == a["_aeid"], "left").drop("_aeid")
    df = with_contract_salary(df).withColumns({
        "taxable_allowances": F.coalesce("taxable_allowances", ZERO()),
        "exempt_allowances": F.coalesce("exempt_allowances", ZERO()),
    })
    return df.withColumn("gross", (F.col("contract_salary") + F.col("taxable_allowances")).cast(GROSS))


# ---------------------------------------------------------------- rules

def _income_range(income) -> Column:
    """The power of two below an income; all incomes under 2 share one range."""
    return F.floor(F.log2(F.greatest(income.cast("double"), F.lit(1.0)))).cast("int")


def brackets_by_range(pay_rules: DataFrame) -> DataFrame:
    """Every bracket once for each income range it touches (at most 37), so that brackets can be joined on equal values."""
    high = F.coalesce("max_income", money_lit(OPEN_BRACKET_CAP))
    return rules_of(pay_rules, "TAX_SLAB").where(F.col("min_income") <= high).select(
        F.col("fk_company_id").alias("_owner"), F.col("min_income").alias("_low"), high.alias("_high"),
        F.struct(F.col("fk_company_id").isNull().alias("shared"), F.col("rule_id").alias("id"), F.col("tax_rate").alias("rate")).alias("_bracket"),
        F.explode(F.sequence(_income_range(F.col("min_income")), _income_range(high))).alias("_range"))


def tenant_rates(pay_rules: DataFrame, period: PayPeriod) -> DataFrame:
    """Per tenant with contribution rates of its own: their sum."""
    return (rules_of(pay_rules, "STATUTORY_RATE")
            .where(F.col("fk_company_id").isNotNull() & (F.col("effective_date") <= ts_lit(period.rate_cutoff)))
            .groupBy(F.col("fk_company_id").alias("_tc")).agg(F.sum("rate").alias("_own_rate")))


def shared_rate(pay_rules: DataFrame, period: PayPeriod):
    """Sum of global contribution rates effective by the cut-off, as a scalar subquery."""
    rates = rules_of(pay_rules, "STATUTORY_RATE").where(
        F.col("fk_company_id").isNull() & (F.col("effective_date") <= ts_lit(period.rate_cutoff)))
    return rates.select(F.coalesce(F.sum("rate"), F.lit(0)).cast(RATE_SUM)).scalar()


def with_bracket(g: DataFrame, pay_rules: DataFrame, *key: str) -> DataFrame:
    """Add slab_id and tax_rate to rows holding company_id and gross, told apart by ``key``.

    The bracket is the tenant's own first, then the global one; among those the
    lowest rule id whose bounds (inclusive, open end 99,999,999,999) hold the
    unrounded gross. Each row asks once for its tenant's brackets and once for
    the global ones.
    """
    asked = g.withColumn("_range_of", _income_range(F.col("gross"))).withColumn("_asks", F.explode(F.array("company_id", F.lit(None).cast("long"))))
    b = brackets_by_range(pay_rules)
    met = asked.join(b, asked["_asks"].eqNullSafe(b["_owner"]) & (F.col("_range_of") == F.col("_range"))
                     & F.col("gross").between(F.col("_low"), F.col("_high")), "left")
    best = met.groupBy(*key).agg(F.first(F.struct(*g.columns)).alias("_row"), F.min("_bracket").alias("_best"))
    return best.select("_row.*", F.col("_best.id").alias("slab_id"), F.col("_best.rate").alias("tax_rate"))


def with_rules(g: DataFrame, pay_rules: DataFrame, period: PayPeriod) -> DataFrame:
    """Add slab_id, tax_rate and statutory_rate to employees with company_id and gross; rates of all versions, tenant and global, add up."""
    out = lookup_join(with_bracket(g, pay_rules, "employee_id"), tenant_rates(pay_rules, period), [("company_id", "_tc")])
    rate = (F.coalesce(F.col("_own_rate"), F.lit(0)) + shared_rate(pay_rules, period)).cast(RATE_SUM)
    return out.withColumn("statutory_rate", rate).drop("_own_rate", "_tc")


# ---------------------------------------------------------------- the whole calculation

REASONS = (
    "ALREADY_PAID", "NO_JOB_TITLE", "NO_BASE_SALARY", "NO_ACTIVE_CONTRACT", "NO_MULTIPLIER", "NO_TAX_BRACKET")


def payroll_calculation(tables, period: PayPeriod, paid: DataFrame | None = None) -> DataFrame:
    """Every employee with every intermediate figure and a reject reason (NULL when paid).

    ``paid`` overrides the stored payroll rows that mark employees as already
    paid for the period.
    """
    g = gross_pay(tables["employees"], tables["job_titles"], tables["employee_contracts"],
                  tables["employee_allowances"], tables["pay_rules"], period)
    d = deduction_totals(tables["employee_deductions"], period)
    g = g.join(d, g["employee_id"] == d["_deid"], "left").drop("_deid")
    g = g.withColumn("deductions", F.coalesce("deductions", ZERO()))
    stored = tables["payroll_summary"] if paid is None else paid
    already = stored.where((F.col("period_month") == F.lit(period.month)) & (F.col("period_year") == F.lit(period.year)))
    g = has_key(g, already, [("employee_id", "fk_employee_id")], "already_paid")

    return with_net_pay(with_rules(g, tables["pay_rules"], period))


def with_net_pay(g: DataFrame) -> DataFrame:
    """Add taxes, net pay and the reject reason to rows that have gross, deductions and the rates."""
    income_tax = F.col("gross") * F.col("tax_rate") * PERCENT()
    cut = F.col("gross") * F.col("statutory_rate")
    g = g.withColumns({"income_tax": income_tax, "statutory_cut": cut})
    g = g.withColumn("total_tax", F.col("income_tax") + F.col("statutory_cut"))
    g = g.withColumn("net", F.col("gross") - F.col("total_tax") - F.col("deductions") + F.col("exempt_allowances"))
    reason = (F.when(F.col("already_paid"), F.lit("ALREADY_PAID"))
              .when(~F.col("title_found"), F.lit("NO_JOB_TITLE"))
              .when(F.col("base_salary").isNull(), F.lit("NO_BASE_SALARY"))
              .when(F.col("contract_id").isNull(), F.lit("NO_ACTIVE_CONTRACT"))
              .when(F.col("salary_multiplier").isNull(), F.lit("NO_MULTIPLIER"))
              .when(F.col("slab_id").isNull(), F.lit("NO_TAX_BRACKET")))
    return g.withColumn("reason", reason)


def payroll_rows(calc: DataFrame, period: PayPeriod, now: dt.datetime) -> DataFrame:
    """Stored form of the paid employees: figures rounded half away from zero, status PAID."""
    return calc.where(F.col("reason").isNull()).select(
        "employee_id", "company_id",
        F.lit(period.month).alias("period_month"), F.lit(period.year).alias("period_year"),
        cents(F.col("gross")).alias("gross_salary"),
        cents(F.col("total_tax")).alias("total_tax"),
        cents(F.col("net")).alias("net_salary"),
        F.lit("PAID").alias("payment_status"),
        ts_lit(now).alias("payment_date"))


def payroll_rejects(calc: DataFrame) -> DataFrame:
    return calc.where(F.col("reason").isNotNull()).select("employee_id", "company_id", "reason")


def payslip_detail(calc: DataFrame) -> DataFrame:
    wide = "decimal(38,10)"
    return calc.where(F.col("reason").isNull()).select(
        "employee_id", "base_salary", "salary_multiplier",
        F.col("additional_fixed").cast("decimal(15,2)").alias("additional_fixed"),
        F.col("contract_salary").cast(wide).alias("contract_salary"),
        "taxable_allowances", "exempt_allowances", "deductions",
        F.col("gross").cast(wide).alias("gross"), "tax_rate",
        F.col("income_tax").cast(wide).alias("income_tax"), "statutory_rate",
        F.col("statutory_cut").cast(wide).alias("statutory_cut"),
        F.col("total_tax").cast(wide).alias("total_tax"),
        F.col("net").cast(wide).alias("net"))


def net_pay(calc: DataFrame) -> DataFrame:
    wide = "decimal(38,10)"
    return calc.where(F.col("reason").isNull()).select(
        "employee_id", "deductions",
        F.col("total_tax").cast(wide).alias("total_tax"),
        F.col("net").cast(wide).alias("net"),
        cents(F.col("gross")).alias("rounded_gross"),
        cents(F.col("total_tax")).alias("rounded_tax"),
        cents(F.col("net")).alias("rounded_net"))


def gross_output(g: DataFrame) -> DataFrame:
    return g.select("employee_id", "taxable_allowances", "exempt_allowances",
                    F.col("gross").cast("decimal(38,6)").alias("gross"))


def tax_bracket_output(g: DataFrame, pay_rules: DataFrame, period: PayPeriod) -> DataFrame:
    gg = with_rules(g.where(F.col("gross").isNotNull()), pay_rules, period)
    return gg.select("employee_id", F.col("gross").cast("decimal(38,6)").alias("gross"), "slab_id", "tax_rate")


def income_tax_output(g: DataFrame, pay_rules: DataFrame, period: PayPeriod) -> DataFrame:
    gg = with_rules(g.where(F.col("gross").isNotNull()), pay_rules, period).where(F.col("slab_id").isNotNull())
    return gg.select(
        "employee_id", F.col("gross").cast("decimal(38,6)").alias("gross"), "tax_rate",
        (F.col("gross") * F.col("tax_rate") * PERCENT()).cast("decimal(38,10)").alias("income_tax"))


def statutory_output(g: DataFrame, pay_rules: DataFrame, period: PayPeriod) -> DataFrame:
    gg = with_rules(g.where(F.col("gross").isNotNull()), pay_rules, period)
    return gg.select(
        "employee_id", "statutory_rate",
        (F.col("gross") * F.col("statutory_rate")).cast("decimal(38,10)").alias("statutory_cut"))

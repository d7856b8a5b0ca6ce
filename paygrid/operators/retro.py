"""What ledger entries posted or deleted later change in months that are already paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrid.functions import cents
from paygrid.operators.joins import cut_to_keys, lookup_join
from paygrid.operators.payroll import (
    GROSS, RATE_SUM, SUMS, ZERO, active_contract, allowance_sums, base_salary, rules_of, typed_allowances, with_bracket, with_contract_salary, with_net_pay)
from paygrid.operators.replay import STORED, added_rows, judge_requests
from paygrid.session import saved

LEDGER_OPS = ("POST_ALLOWANCE", "POST_DEDUCTION", "DELETE_ALLOWANCE")
MONTH = ["employee_id", "period_year", "period_month"]


def retro_pay(tables) -> DataFrame:
    """What each employee is still owed, or owes, for every paid month in which requests posted or deleted ledger entries.

    The month's pay is computed from the ledger before and after all ledger
    requests, each rounded to cents, and the difference returned. Where either
    can't be computed, ``reason`` says why and the changes are NULL. Only the
    employees and months concerned are read from the ledger, whatever their number.
    """
    requests = tables["hr_requests"].where(F.col("op").isin(*LEDGER_OPS))
    accepted = saved(judge_requests(tables.with_tables(hr_requests=requests)).where("outcome = 'ACCEPTED'"), "retro-requests")
    deletes = accepted.where("op = 'DELETE_ALLOWANCE'").groupBy(F.col("allowance_id").alias("_id"), F.col("company_id").alias("_tenant")).agg(
        F.max("request_seq").alias("_deleted"))
    new = added_rows(accepted.where("op != 'DELETE_ALLOWANCE'"))
    deleted = cut_to_keys(tables["employee_allowances"], "emp_allowance_id", deletes, "_id").join(
        deletes, (F.col("emp_allowance_id") == F.col("_id")) & (F.col("fk_company_id") == F.col("_tenant")), "left_semi")
    concerned = (_months(deleted, "payment_date").union(_months(new["employee_allowances"], "payment_date"))
                 .union(_months(new["employee_deductions"], "deduction_date")).distinct())
    paid = cut_to_keys(tables["payroll_summary"], "fk_employee_id", concerned, "employee_id").select(
        F.col("fk_employee_id").alias("employee_id"), "period_year", "period_month")
    concerned = saved(concerned.join(paid, MONTH, "left_semi"), "retro-months")

    def ledger(table: str, date: str) -> DataFrame:
        """The table's rows of the months concerned, once for each time (before, after the requests) they were there."""
        stored = cut_to_keys(tables[table], "fk_employee_id", concerned, "employee_id").withColumn("request_seq", F.lit(STORED).cast("long"))
        rows = stored.unionByName(new[table]).withColumns(_month(date)).withColumn("employee_id", F.col("fk_employee_id")).join(concerned, MONTH, "left_semi")
        if table == "employee_allowances":
            rows = rows.join(deletes, (F.col("emp_allowance_id") == F.col("_id")) & (F.col("fk_company_id") == F.col("_tenant")), "left")
        else:
            rows = rows.withColumn("_deleted", F.lit(None).cast("long"))
        times = F.array(F.when(F.col("request_seq") == STORED, False), F.when(F.col("_deleted").isNull() | (F.col("_deleted") < F.col("request_seq")), True))
        return rows.withColumn("after", F.explode(F.array_compact(times)))

    moment = [*MONTH, "after"]
    allowances = typed_allowances(ledger("employee_allowances", "payment_date"), tables["pay_rules"], *moment).groupBy(*moment).agg(*allowance_sums())
    deductions = ledger("employee_deductions", "deduction_date").groupBy(*moment, "emp_deduction_id").agg(F.max("amount").alias("amount"))
    deductions = deductions.groupBy(*moment).agg(F.sum("amount").cast(SUMS).alias("deductions"))

    staff = base_salary(cut_to_keys(tables["employees"], "employee_id", concerned, "employee_id"), tables["job_titles"])
    contract = active_contract(cut_to_keys(tables["employee_contracts"], "fk_employee_id", concerned, "employee_id"))
    staff = with_contract_salary(lookup_join(staff, contract, [("employee_id", "_ceid")]).drop("_ceid"))
    g = concerned.withColumn("after", F.explode(F.array(F.lit(False), F.lit(True)))).join(staff, "employee_id")
    g = g.join(allowances, moment, "left").join(deductions, moment, "left")
    g = g.withColumns({c: F.coalesce(c, ZERO()) for c in ("taxable_allowances", "exempt_allowances", "deductions")})
    g = g.withColumns({"gross": (F.col("contract_salary") + F.col("taxable_allowances")).cast(GROSS), "already_paid": F.lit(False)})
    pay = with_net_pay(_with_rates(with_bracket(g, tables["pay_rules"], *moment), tables["pay_rules"]))

    at = lambda figure, after: F.max(F.when(F.col("after") == after, cents(F.col(figure))))
    change = lambda figure: F.when(F.max("reason").isNull(), at(figure, True) - at(figure, False)).cast("decimal(16,2)")
    return pay.groupBy("employee_id", "company_id", "period_month", "period_year").agg(
        change("gross").alias("gross_change"), change("total_tax").alias("tax_change"), change("net").alias("net_change"), F.max("reason").alias("reason"))


def _month(date: str) -> dict[str, Column]:
    return {"period_year": F.year(date), "period_month": F.month(date)}


def _months(ledger: DataFrame, date: str) -> DataFrame:
    return ledger.withColumns(_month(date)).select(F.col("fk_employee_id").alias("employee_id"), "period_year", "period_month")


def _with_rates(pay: DataFrame, pay_rules: DataFrame) -> DataFrame:
    """Add each row's statutory_rate: all rates, the tenant's and global ones, effective by midnight starting the month's last day."""
    key = ["company_id", "period_year", "period_month"]
    asked = pay.select(*key).distinct().withColumn("company_id", F.explode(F.array("company_id", F.lit(None).cast("long")))).distinct()
    last_day = F.last_day(F.make_date("period_year", "period_month", F.lit(1))).cast("timestamp_ntz")
    rates = rules_of(pay_rules, "STATUTORY_RATE").select("fk_company_id", "effective_date", "rate")
    sums = asked.join(rates, F.col("company_id").eqNullSafe(F.col("fk_company_id")) & (F.col("effective_date") <= last_day)).groupBy(*key).agg(F.sum("rate").alias("rate"))
    own = sums.where("company_id IS NOT NULL").withColumnRenamed("rate", "_own")
    shared = sums.where("company_id IS NULL").drop("company_id").withColumnRenamed("rate", "_shared")
    rated = pay.join(own, key, "left").join(shared, key[1:], "left")
    total = F.coalesce("_own", F.lit(0)) + F.coalesce("_shared", F.lit(0))
    return rated.withColumn("statutory_rate", total.cast(RATE_SUM)).drop("_own", "_shared")

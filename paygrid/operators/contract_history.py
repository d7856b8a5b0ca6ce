"""From when to when each active contract's pay terms held, though updates overwrite them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paygrid.operators.joins import cut_to_keys, left_by_keys
from paygrid.operators.replay import OWNERS, STORED, accepted_changes, added_rows, judge_requests, keys_of, with_ends
from paygrid.session import saved

TERMS = ["contract_id", "employee_id", "request_seq", "salary_multiplier", "additional_fixed_salary", "valid_from"]

# These neither change contracts nor add or remove rows, so no outcome of another request depends on them.
WITHOUT_EFFECT = ("ADD_USER", "REASSIGN_EMPLOYEE", "CORRECT_ATTENDANCE", "AMEND_PAYROLL")

def contract_history(tables) -> DataFrame:
    """One row for each time span in which an active contract had the terms of one request (NULL: its stored terms).

    Terms begin when their request was received, though never before the
    contract does. A request that arrived late doesn't undo later ones: of all
    terms begun by a moment, those of the highest request_seq hold. Removing the
    employee ends the contract's terms; its id may be used again afterwards.
    Only contracts that requests concern are shuffled.
    """
    judged = judge_requests(tables.with_tables(hr_requests=tables["hr_requests"].where(~F.col("op").isin(*WITHOUT_EFFECT))))
    accepted = saved(judged.where("outcome = 'ACCEPTED' AND op IN ('ADD_CONTRACT', 'REVISE_CONTRACT', 'DELETE_EMPLOYEE')"), "contract-requests")
    adds, removals = accepted_changes(accepted)
    changes = accepted.where("op != 'ADD_CONTRACT'").select(
        F.col("request_seq").alias("seq"), "op", "received_at", F.col("employee_id").alias("of_employee"), F.col("company_id").alias("of_company"),
        F.col("salary_multiplier").alias("multiplier"), F.col("amount").alias("fixed"))
    stored = tables["employee_contracts"].where("is_active = 1").withColumn("request_seq", F.lit(STORED).cast("long"))
    contracts = cut_to_keys(stored, "fk_employee_id", changes, "of_employee").unionByName(added_rows(adds)["employee_contracts"])
    contracts = with_ends(contracts.withColumns({"born": F.col("request_seq"), "owners": keys_of("employee_contracts", OWNERS)}), removals)

    begins = F.greatest("received_at", "contract_start_date").alias("valid_from")
    revises = ((F.col("op") == "REVISE_CONTRACT") & (F.col("fk_employee_id") == F.col("of_employee")) & (F.col("fk_company_id") == F.col("of_company"))
               & (F.col("seq") > F.col("born")) & (F.col("died").isNull() | (F.col("seq") < F.col("died"))))
    revised = contracts.join(changes, revises).select(
        "contract_id", F.col("fk_employee_id").alias("employee_id"), F.col("seq").alias("request_seq"), F.col("multiplier").alias("salary_multiplier"),
        F.col("fixed").alias("additional_fixed_salary"), begins, F.lit(True).alias("holds"))
    removed = contracts.join(changes, F.col("died") == F.col("seq")).select(
        "contract_id", F.col("fk_employee_id").alias("employee_id"), F.col("seq").alias("request_seq"), "salary_multiplier", "additional_fixed_salary",
        begins, F.lit(False).alias("holds"))
    spans = time_spans(_first_terms(contracts).withColumn("holds", F.lit(True)).unionByName(revised).unionByName(removed)).where("holds").drop("holds")
    untouched = _first_terms(left_by_keys(stored, "fk_employee_id", changes, "of_employee"))
    history = spans.unionByName(untouched.withColumn("valid_to", F.lit(None).cast("timestamp_ntz")))
    return history.select(*TERMS, "valid_to").withColumn("request_seq", F.when(F.col("request_seq") != STORED, F.col("request_seq")))


def _first_terms(contracts: DataFrame) -> DataFrame:
    return contracts.withColumns({"employee_id": F.col("fk_employee_id"), "valid_from": F.col("contract_start_date")}).select(*TERMS)


def time_spans(terms: DataFrame) -> DataFrame:
    """The terms that hold for any time, with ``valid_to``, when the next ones of the contract take over.

    Terms hold from their begin if their request_seq is above those of all terms
    begun before. What earlier days have reached is carried into each day, so
    that a contract changed without end is shared by many tasks.
    """
    rest = [c for c in terms.columns if c not in ("contract_id", "valid_from")]
    latest = terms.groupBy("contract_id", "valid_from").agg(F.max_by(F.struct(*rest), "request_seq").alias("t"))
    latest = latest.select("contract_id", "valid_from", "t.*", F.to_date("valid_from").alias("day"))
    days = Window.partitionBy("contract_id").orderBy("day")
    in_day = Window.partitionBy("contract_id", "day").orderBy("valid_from")
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    reached = latest.groupBy("contract_id", "day").agg(F.max("request_seq").alias("top")).select("contract_id", "day", F.max("top").over(before(days)).alias("carried"))
    held = latest.join(reached, ["contract_id", "day"]).withColumn("passed", F.greatest("carried", F.max("request_seq").over(before(in_day))))
    held = held.where("passed IS NULL OR request_seq > passed").drop("carried", "passed")
    following = held.groupBy("contract_id", "day").agg(F.min("valid_from").alias("first")).select("contract_id", "day", F.lead("first").over(days).alias("next_day"))
    ended = held.join(following, ["contract_id", "day"]).withColumn("valid_to", F.coalesce(F.lead("valid_from").over(in_day), "next_day"))
    return ended.select(*terms.columns, "valid_to")

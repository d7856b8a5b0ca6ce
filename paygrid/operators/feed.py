"""The HR change feed: one request per row, applied in request_seq order.

Repeated deliveries carry the same request_seq and identical values, so a
request counts once. Checks of a request look at the stored tables and, where a
rule says so, at earlier requests of the same operation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrid.operators.grouping import group_min
from paygrid.operators.joins import cut_to_keys, has_key
from paygrid.sources.schemas import OP_EXTRA_REQUIRED, OP_TARGET_ID, OPS


@dataclass
class Applied:
    """What applying requests gives: the per-request result, changed tables and rejects."""

    result: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    rejects: DataFrame | None = None
    appended: dict[str, DataFrame] = field(default_factory=dict)
    checked: DataFrame | None = None
    removed: dict[str, DataFrame] = field(default_factory=dict)

    def accepted(self) -> DataFrame:
        return self.checked.where(F.col("outcome") == F.lit("ACCEPTED"))


def distinct_requests(hr_requests: DataFrame) -> DataFrame:
    """One row per request_seq; repeated deliveries are identical copies."""
    return hr_requests.dropDuplicates(["request_seq"])


def requests_of(hr_requests: DataFrame, op: str) -> DataFrame:
    return distinct_requests(hr_requests.where(F.col("op") == F.lit(op)))


def asked_rows(tables, table: str, column: str, argument: str, op: str | None = None) -> DataFrame:
    """Stored rows that requests (of one operation, if given) may name: ``column`` holds a value that they give as ``argument``."""
    requests = tables["hr_requests"] if op is None else tables["hr_requests"].where(F.col("op") == F.lit(op))
    return cut_to_keys(tables[table], column, requests, argument)


def earlier_use(df: DataFrame, keys, flag: str) -> DataFrame:
    """Flag requests whose keys were already used by a request with a lower request_seq (NULLs equal)."""
    out = group_min(df, list(keys), "request_seq", "_first_seq")
    return out.withColumn(flag, F.col("request_seq") > F.col("_first_seq")).drop("_first_seq")


def earliest_claims(requests: DataFrame, keys: list[list[str]]) -> DataFrame:
    """The requests that are the first to use each of ``keys``, every one a list of columns (NULLs equal)."""
    later = [f"_later_{i}" for i in range(len(keys))]
    for key, flag in zip(keys, later):
        requests = earlier_use(requests, key, flag)
    return requests.where(~F.greatest(F.lit(False), *later)).drop(*later)


def first_of(conditions: list[tuple[str, Column]], accepted: str = "ACCEPTED") -> Column:
    """The label of the first condition that holds, else ``accepted``."""
    expr = None
    for label, cond in conditions:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(label)) if expr is None else expr.when(c, F.lit(label))
    return expr.otherwise(F.lit(accepted)) if expr is not None else F.lit(accepted)


def validate_requests(hr_requests: DataFrame, companies: DataFrame, dedupe: bool = True) -> DataFrame:
    """Each distinct request with valid/reason: op, tenant and required ids checked."""
    r = distinct_requests(hr_requests) if dedupe else hr_requests
    r = has_key(r, companies, [("company_id", "company_id")], "_tenant_known")
    op = F.col("op")
    missing = F.lit(False)
    for name in OPS:
        need = [OP_TARGET_ID[name], *OP_EXTRA_REQUIRED.get(name, ())]
        miss = F.lit(False)
        for c in need:
            miss = miss | F.col(c).isNull()
        missing = F.when(op == F.lit(name), miss).otherwise(missing)
    reason = (F.when(~op.isin(*OPS) | op.isNull(), F.lit("UNKNOWN_OP"))
              .when(F.col("company_id").isNull(), F.lit("MISSING_TENANT"))
              .when((op != F.lit("ADD_COMPANY")) & ~F.col("_tenant_known"), F.lit("UNKNOWN_TENANT"))
              .when(missing, F.lit("MISSING_ARGUMENT")))
    return r.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("_tenant_known")


def ingest_result(validated: DataFrame) -> DataFrame:
    return validated.select("request_seq", "op", "received_at", "valid", "reason")

"""The change feed applied in strict request order, without going through it one request at a time.

Each request is judged on the tables as all earlier accepted requests left
them. What a request asks of the tables is how many rows exist under some keys:
the new id, the parents, the row to change. A row exists from the request that
creates it to the one that removes it, so the answers are running counts of
created minus removed rows in request order.

Which requests create and remove rows depends on the outcomes, and these on the
counts. So all outcomes are guessed and then judged again, all at once, until
none changes. A request depends on earlier ones only. Whatever the first guess,
each pass therefore settles at least the first request that is still wrong, and
there is only one result that can stand. In practice a pass settles all requests
whose causes are settled, and few passes are needed. After the first pass, only
requests are judged again that count rows which the last changes concern.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paygrid.operators.changes import FIGURES, running_last
from paygrid.operators.derived import ATTENDANCE_START, LOG_START
from paygrid.operators.feed import distinct_requests
from paygrid.operators.ids import assign_ids, next_id
from paygrid.operators.joins import cut_to_keys
from paygrid.session import saved
from paygrid.sources.schemas import ACTION_DELETE, ACTION_INSERT, ACTION_UPDATE, PASSWORD_PLACEHOLDER, SCHEMAS

STORED = -1  # stands for the request that created a stored row
RANGE_BITS = 16

USERS = "user_id long, company_id long, username string, password_hash string, email string, role string"

# Each operation's checks in order: a label, and the condition that gives it. The names in capitals are
# counts of rows that exist under the keys in ASKS.
CHECKS = {
    "ADD_COMPANY": [("MISSING_KEY", "company_id IS NULL"), ("DUPLICATE_KEY", "TAKEN > 0"), ("NULL_VALUE", "nullif(name_text, '') IS NULL"),
                    ("TOO_LONG", "octet_length(name_text) > 150 OR octet_length(email) > 100")],
    "ADD_DEPARTMENT": [("MISSING_KEY", "department_id IS NULL"), ("DUPLICATE_KEY", "TAKEN > 0"),
                       ("NULL_VALUE", "company_id IS NULL OR nullif(name_text, '') IS NULL"), ("TOO_LONG", "octet_length(name_text) > 100"),
                       ("UNKNOWN_PARENT", "TENANT = 0")],
    "ADD_JOB_TITLE": [("MISSING_KEY", "job_title_id IS NULL"), ("DUPLICATE_KEY", "TAKEN > 0"),
                      ("NULL_VALUE", "company_id IS NULL OR nullif(name_text, '') IS NULL"), ("TOO_LONG", "octet_length(name_text) > 100"),
                      ("UNKNOWN_PARENT", "TENANT = 0")],
    "ADD_USER": [("MISSING_KEY", "user_id IS NULL"), ("DUPLICATE_KEY", "TAKEN > 0"), ("NULL_VALUE", "company_id IS NULL OR nullif(name_text, '') IS NULL"),
                 ("TOO_LONG", "octet_length(name_text) > 50 OR octet_length(email) > 100 OR octet_length(role) > 30"), ("UNKNOWN_PARENT", "TENANT = 0")],
    "ADD_EMPLOYEE": [("MISSING_KEY", "employee_id IS NULL"), ("DUPLICATE_KEY", "TAKEN > 0"),
                     ("NULL_VALUE", "company_id IS NULL OR department_id IS NULL OR job_title_id IS NULL"
                                    " OR nullif(first_name, '') IS NULL OR nullif(last_name, '') IS NULL"),
                     ("TOO_LONG", "octet_length(first_name) > 50 OR octet_length(last_name) > 50 OR octet_length(national_id) > 11"),
                     ("UNKNOWN_PARENT", "TENANT = 0 OR DEPARTMENT = 0 OR TITLE = 0"), ("DUPLICATE_NATIONAL_ID", "REPEATED > 0")],
    "ADD_CONTRACT": [("MISSING_KEY", "contract_id IS NULL"), ("DUPLICATE_KEY", "TAKEN > 0"), ("NULL_VALUE", "employee_id IS NULL OR company_id IS NULL"),
                     ("UNKNOWN_PARENT", "TENANT = 0 OR EMPLOYEE = 0")],
    "ADD_PAYROLL": [("MISSING_KEY", "payroll_id IS NULL"), ("DUPLICATE_KEY", "TAKEN > 0"),
                    ("NULL_VALUE", "employee_id IS NULL OR company_id IS NULL OR period_month IS NULL OR period_year IS NULL"
                                   " OR gross_salary IS NULL OR net_salary IS NULL OR total_tax IS NULL"),
                    ("TOO_LONG", "octet_length(payment_status) > 30"), ("UNKNOWN_PARENT", "TENANT = 0 OR EMPLOYEE = 0"),
                    ("DUPLICATE_PERIOD", "REPEATED > 0")],
    "POST_ALLOWANCE": [("MISSING_KEY", "allowance_id IS NULL"), ("DUPLICATE_KEY", "TAKEN > 0"),
                       ("NULL_VALUE", "employee_id IS NULL OR company_id IS NULL OR type_id IS NULL OR amount IS NULL OR entry_date IS NULL"),
                       ("UNKNOWN_PARENT", "TENANT = 0 OR EMPLOYEE = 0 OR TYPE = 0")],
    "POST_DEDUCTION": [("MISSING_KEY", "deduction_id IS NULL"), ("DUPLICATE_KEY", "TAKEN > 0"),
                       ("NULL_VALUE", "employee_id IS NULL OR company_id IS NULL OR type_id IS NULL OR amount IS NULL OR entry_date IS NULL"),
                       ("SKIPPED", "amount <= 0"), ("UNKNOWN_PARENT", "TENANT = 0 OR EMPLOYEE = 0 OR TYPE = 0")],
    "REASSIGN_EMPLOYEE": [("-20001", "TARGET = 0"), ("NULL_VALUE", "department_id IS NULL OR job_title_id IS NULL"),
                          ("UNKNOWN_PARENT", "DEPARTMENT = 0 OR TITLE = 0")],
    "REVISE_CONTRACT": [("-20002", "TARGET = 0")],
    "CORRECT_ATTENDANCE": [("-20003", "TARGET = 0")],
    "UPSERT_ATTENDANCE": [("NULL_VALUE", "employee_id IS NULL OR period_month IS NULL OR period_year IS NULL OR (company_id IS NULL AND TARGET = 0)"),
                          ("UNKNOWN_PARENT", "EMPLOYEE = 0")],
    "AMEND_PAYROLL": [("NOT_FOUND", "TARGET = 0")],
    "DELETE_EMPLOYEE": [("-20004", "TARGET = 0"), ("CHILD_EXISTS", "CHILDREN > OWN_CHILDREN")],
    "DELETE_ALLOWANCE": [("-20005", "TARGET = 0")],
    "DELETE_PAYROLL": [("-20006", "TARGET = 0")],
}

# The keys whose rows each operation counts, as a kind and request columns.
PARENTS = {"TENANT": ("company", "company_id"), "EMPLOYEE": ("employee", "employee_id"), "DEPARTMENT": ("department", "department_id"),
           "TITLE": ("title", "job_title_id")}
ASKS = {
    "ADD_COMPANY": {"TAKEN": ("company", "company_id")},
    "ADD_DEPARTMENT": {"TAKEN": ("department", "department_id")},
    "ADD_JOB_TITLE": {"TAKEN": ("title", "job_title_id")},
    "ADD_USER": {"TAKEN": ("user", "user_id")},
    "ADD_EMPLOYEE": {"TAKEN": ("employee", "employee_id"), "REPEATED": ("person", "company_id", "coalesce(national_id, '')")},
    "ADD_CONTRACT": {"TAKEN": ("contract", "contract_id")},
    "ADD_PAYROLL": {"TAKEN": ("payroll", "payroll_id"), "REPEATED": ("period", "employee_id", "period_month", "period_year")},
    "POST_ALLOWANCE": {"TAKEN": ("allowance", "allowance_id"), "TYPE": ("ALLOWANCE_TYPE", "type_id")},
    "POST_DEDUCTION": {"TAKEN": ("deduction", "deduction_id"), "TYPE": ("DEDUCTION_TYPE", "type_id")},
    "REASSIGN_EMPLOYEE": {"TARGET": ("employee", "employee_id", "company_id")},
    "REVISE_CONTRACT": {"TARGET": ("active", "employee_id", "company_id")},
    "CORRECT_ATTENDANCE": {"TARGET": ("attendance", "attendance_id", "employee_id", "company_id")},
    "UPSERT_ATTENDANCE": {"TARGET": ("month", "employee_id", "period_month", "period_year")},
    "AMEND_PAYROLL": {"TARGET": ("payroll", "payroll_id")},
    "DELETE_EMPLOYEE": {"TARGET": ("employee", "employee_id", "company_id"), "CHILDREN": ("child", "employee_id"),
                        "OWN_CHILDREN": ("child", "employee_id", "company_id")},
    "DELETE_ALLOWANCE": {"TARGET": ("allowance", "allowance_id", "company_id")},
    "DELETE_PAYROLL": {"TARGET": ("payroll", "payroll_id", "company_id")},
}
# What is kept of each request while outcomes change: these, and the columns that name what a delete removes.
VERDICT = ("request_seq", "op", "company_id", "employee_id", "allowance_id", "payroll_id", "outcome", "TARGET")
COUNTS = ("TAKEN", "TARGET", "REPEATED", "TYPE", "CHILDREN", "OWN_CHILDREN", *PARENTS)

# The keys under which a row of each table counts.
OF_EMPLOYEE = [("child", "fk_employee_id", "fk_company_id"), ("child", "if(fk_company_id IS NULL, NULL, fk_employee_id)")]
ROW_KEYS = {
    "companies": [("company", "company_id")],
    "departments": [("department", "department_id")],
    "job_titles": [("title", "job_title_id")],
    "users": [("user", "user_id")],
    "employees": [("employee", "employee_id"), ("employee", "employee_id", "fk_company_id"), ("person", "fk_company_id", "coalesce(national_id, '')")],
    "employee_contracts": [("contract", "contract_id"), ("active", "if(is_active = 1, fk_employee_id, NULL)", "fk_company_id"), *OF_EMPLOYEE],
    "attendance_records": [("attendance", "attendance_id", "fk_employee_id", "fk_company_id"),
                           ("month", "fk_employee_id", "record_month", "record_year"), *OF_EMPLOYEE],
    "employee_allowances": [("allowance", "emp_allowance_id"), ("allowance", "emp_allowance_id", "fk_company_id"), *OF_EMPLOYEE],
    "employee_deductions": [("deduction", "emp_deduction_id"), *OF_EMPLOYEE],
    "payroll_summary": [("payroll", "payroll_id"), ("payroll", "payroll_id", "fk_company_id"),
                        ("period", "fk_employee_id", "period_month", "period_year"), *OF_EMPLOYEE],
}

# What removes a row of each table: the deletion of its employee within its tenant, or its own.
OWNERS = {
    "employees": [("employee", "employee_id", "fk_company_id")],
    "employee_contracts": [("employee", "fk_employee_id", "fk_company_id")],
    "attendance_records": [("employee", "fk_employee_id", "fk_company_id")],
    "employee_allowances": [("employee", "fk_employee_id", "fk_company_id"), ("allowance", "emp_allowance_id", "fk_company_id")],
    "employee_deductions": [("employee", "fk_employee_id", "fk_company_id")],
    "payroll_summary": [("employee", "fk_employee_id", "fk_company_id"), ("payroll", "payroll_id", "fk_company_id")],
}

# The row that each accepted request adds, by table; columns not named are NULL.
NEW_ROWS = {
    "ADD_COMPANY": ("companies", {"company_id": "company_id", "company_name": "name_text", "contact_email": "nullif(email, '')"}),
    "ADD_DEPARTMENT": ("departments", {"department_id": "department_id", "fk_company_id": "company_id", "department_name": "name_text"}),
    "ADD_JOB_TITLE": ("job_titles", {"job_title_id": "job_title_id", "fk_company_id": "company_id", "title_name": "name_text", "min_base_salary": "amount"}),
    "ADD_USER": ("users", {"user_id": "user_id", "company_id": "company_id", "username": "name_text", "password_hash": f"'{PASSWORD_PLACEHOLDER}'",
                           "email": "email", "role": "role"}),
    "ADD_EMPLOYEE": ("employees", {"employee_id": "employee_id", "fk_company_id": "company_id", "fk_department_id": "department_id",
                                   "fk_job_title_id": "job_title_id", "employee_code": "concat('EMP', employee_id)", "national_id": "national_id",
                                   "first_name": "first_name", "last_name": "last_name", "children_count": "0", "hire_date": "received_at"}),
    "ADD_CONTRACT": ("employee_contracts", {"contract_id": "contract_id", "fk_employee_id": "employee_id", "fk_company_id": "company_id",
                                            "salary_multiplier": "salary_multiplier", "additional_fixed_salary": "0", "contract_start_date": "received_at",
                                            "is_active": "1"}),
    "ADD_PAYROLL": ("payroll_summary", {"payroll_id": "payroll_id", "fk_employee_id": "employee_id", "fk_company_id": "company_id",
                                        "period_month": "period_month", "period_year": "period_year", "gross_salary": "gross_salary",
                                        "net_salary": "net_salary", "total_tax": "total_tax", "payment_status": "payment_status",
                                        "payment_date": "received_at"}),
    "POST_ALLOWANCE": ("employee_allowances", {"emp_allowance_id": "allowance_id", "fk_employee_id": "employee_id", "fk_company_id": "company_id",
                                               "fk_allowance_type_id": "type_id", "amount": "amount", "payment_date": "entry_date"}),
    "POST_DEDUCTION": ("employee_deductions", {"emp_deduction_id": "deduction_id", "fk_employee_id": "employee_id", "fk_company_id": "company_id",
                                               "fk_deduction_type_id": "type_id", "amount": "amount", "deduction_date": "entry_date"}),
    "UPSERT_ATTENDANCE": ("attendance_records", {"fk_employee_id": "employee_id", "fk_company_id": "company_id", "record_month": "period_month",
                                                 "record_year": "period_year", "worked_days": "worked_days", "overtime_hours": "overtime_hours"}),
}
# A hire also opens its month's attendance.
OPENED = {"fk_employee_id": "employee_id", "fk_company_id": "company_id", "record_month": "month(received_at)", "record_year": "year(received_at)",
          "worked_days": "0", "overtime_hours": "0"}
DELETES = {op: ASKS[op]["TARGET"] for op in ("DELETE_EMPLOYEE", "DELETE_ALLOWANCE", "DELETE_PAYROLL")}


def key_text(kind: str, *values: str) -> str:
    """SQL for a key as text; NULL if a part is. The values stand first, as Spark sorts texts faster that differ in their first bytes."""
    return "concat(" + "".join(f"{v}, '|', " for v in values) + f"'{kind}')"


def keys_of(table: str, keys: dict) -> Column:
    """The keys of a row in the table's layout."""
    return F.expr("array(" + ", ".join(key_text(*k) for k in keys[table]) + ")") if table in keys else F.array().cast("array<string>")


def added_rows(requests: DataFrame) -> dict[str, DataFrame]:
    """For each table the rows that ``requests`` add, in its layout, with ``request_seq``."""
    rows: dict[str, DataFrame] = {}
    for op, (table, values) in [*NEW_ROWS.items(), ("ADD_EMPLOYEE", ("attendance_records", OPENED))]:
        fields = [f.split() for f in USERS.split(", ")] if table == "users" else [(f.name, f.dataType.simpleString()) for f in SCHEMAS[table].fields]
        made = requests.where(F.col("op") == op).select("request_seq", *[F.expr(values.get(c, "NULL")).cast(t).alias(c) for c, t in fields])
        rows[table] = rows[table].unionByName(made) if table in rows else made
    return rows


def counted_before(frame: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``n``: the sum of ``change`` over the rows of ``changes`` with the same key and a lower seq.

    Each key's rows are summed within ranges of seq, and the ranges' totals are
    carried forward, so a key that most requests name is shared by many tasks.
    """
    both = frame.withColumns({"change": F.lit(0).cast("long"), "asks": F.lit(True)}).unionByName(changes.withColumn("asks", F.lit(False)), allowMissingColumns=True)
    both = both.withColumn("part", F.shiftright("seq", RANGE_BITS))
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = both.groupBy("key", "part").agg(F.sum("change").alias("total")).select("key", "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("carried"))
    within = Window.partitionBy("key", "part").orderBy("seq", F.desc("asks")).rowsBetween(Window.unboundedPreceding, 0)
    summed = both.join(totals, ["key", "part"]).withColumn("n", F.col("carried") + F.sum("change").over(within))
    return summed.where("asks").select(*frame.columns, "n")


def with_ends(lives: DataFrame, removals: DataFrame) -> DataFrame:
    """Lives (born, owners) with ``died``, the first request after ``born`` that removes one of the owners' rows."""
    changes = removals.withColumn("change", F.lit(1).cast("long"))
    numbered = counted_before(removals, changes).select("key", "n", F.col("seq").alias("died"))
    spans = cut_to_keys(lives.select(F.explode("owners").alias("key"), F.col("born").alias("seq")), "key", removals, "key").distinct()
    ends = saved(counted_before(spans, changes).join(numbered, ["key", "n"]).select("key", F.col("seq").alias("_born"), "died"), "ends")
    for i in range(2):
        end = ends.select(F.col("key").alias("_owner"), "_born", F.col("died").alias(f"_died{i}"))
        lives = lives.join(end, (F.get("owners", F.lit(i)) == F.col("_owner")) & (F.col("born") == F.col("_born")), "left").drop("_owner", "_born")
    return lives.withColumn("died", F.least("_died0", "_died1")).drop("_died0", "_died1")


def _by_op(cases: dict[str, str], otherwise: str) -> Column:
    return F.expr("CASE op " + " ".join(f"WHEN '{op}' THEN {sql}" for op, sql in cases.items()) + f" ELSE {otherwise} END")


def _outcome() -> Column:
    judge = {op: "CASE " + " ".join(f"WHEN {condition} THEN '{label}'" for label, condition in checks) + " ELSE 'ACCEPTED' END" for op, checks in CHECKS.items()}
    return _by_op(judge, "'UNKNOWN_OP'")


def _removal_keys(deletes: DataFrame) -> DataFrame:
    return deletes.where(F.col("op").isin(*DELETES)).select(_by_op({op: key_text(*k) for op, k in DELETES.items()}, "NULL").alias("key"), F.col("request_seq").alias("seq"))


def accepted_changes(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Requests that add rows, and the keys that accepted deletes remove."""
    accepted = judged.where("outcome = 'ACCEPTED'")
    adds = accepted.where("op != 'UPSERT_ATTENDANCE' OR TARGET = 0")
    return adds, _removal_keys(accepted)


def _asked_again(asked: DataFrame, changed: DataFrame, births: DataFrame, stored: DataFrame) -> DataFrame:
    """All that those requests ask which count rows that the ``changed`` requests add or remove, and maybe a few others."""
    concerned = [births.join(changed.select(F.col("request_seq").alias("born")), "born", "left_semi").select("key")]
    removals = saved(_removal_keys(changed), "changed-removals")
    for lives in (births, stored):
        owned = lives.select("key", F.explode("owners").alias("_owner"))
        concerned.append(cut_to_keys(owned, "_owner", removals, "key").select("key"))
    again = cut_to_keys(asked, "key", reduce(DataFrame.unionByName, concerned), "key")
    return saved(cut_to_keys(asked, "seq", again, "seq"), "asked-again")


def judge_requests(tables) -> DataFrame:
    """Every distinct request with its ``outcome``, judged on the tables as all earlier accepted requests left them.

    An operation that isn't known is UNKNOWN_OP. ``TARGET`` tells how many rows
    the request found to change. Each pass rewrites the verdicts only, not the
    requests with all their columns; the result joins both, so save it before
    you read it more than once.
    """
    guess = {c: F.lit(0 if c in ("TAKEN", "REPEATED", "CHILDREN", "OWN_CHILDREN") else 1).cast("long") for c in COUNTS}
    requests = saved(distinct_requests(tables["hr_requests"]), "requests")
    judged = saved(requests.withColumns(guess).withColumn("outcome", _outcome()).select(*VERDICT), "verdicts")
    asks = {}
    for op, own in ASKS.items():
        named = " ".join(condition for _, condition in CHECKS[op])
        wanted = own | {name: key for name, key in PARENTS.items() if name in named}
        asks[op] = "array(" + ", ".join(f"named_struct('name', '{name}', 'key', {key_text(*key)})" for name, key in wanted.items()) + ")"
    asked = requests.select(F.col("request_seq").alias("seq"), F.explode(_by_op(asks, "NULL")).alias("a")).select("seq", "a.name", "a.key").where("key IS NOT NULL")
    asked = saved(asked, "asked-keys")
    lives = lambda rows, table, born: rows.select(born.cast("long").alias("born"), F.explode(keys_of(table, ROW_KEYS)).alias("key"), keys_of(table, OWNERS).alias("owners")).where("key IS NOT NULL")
    births = saved(reduce(DataFrame.unionByName, [lives(rows, t, F.col("request_seq")) for t, rows in added_rows(requests).items()])
                   .where("key NOT LIKE '%|attendance'").withColumn("rows", F.lit(1).cast("long")).repartition("born"), "births")
    stored = [lives(tables[t], t, F.lit(STORED)) for t in ROW_KEYS if t != "users"]
    rules = tables["pay_rules"].select(F.lit(STORED).cast("long").alias("born"), F.expr("concat(rule_id, '|', rule_kind)").alias("key"), F.array().cast("array<string>").alias("owners"))
    stored = [cut_to_keys(frame, "key", asked, "key") for frame in [*stored, rules]]
    stored = saved(reduce(DataFrame.unionByName, stored).groupBy("born", "key", "owners").agg(F.count("*").alias("rows")), "stored-rows")
    again, held, made, asking, how = asked, stored, births, requests, "left"
    while True:
        adds, removals = accepted_changes(judged)
        removals = saved(removals, "removals")
        alive = held.unionByName(made.join(adds.select(F.col("request_seq").alias("born")), "born", "left_semi"))
        moments = F.explode(F.array(F.struct(F.col("born").alias("seq"), F.col("rows").alias("change")), F.struct(F.col("died").alias("seq"), (-F.col("rows")).alias("change"))))
        changes = with_ends(alive, removals).select("key", moments.alias("m")).select("key", "m.*").where("seq IS NOT NULL").groupBy("key", "seq").agg(F.sum("change").alias("change"))
        counts = counted_before(again, saved(changes, "changes")).groupBy(F.col("seq").alias("request_seq")).agg(
            *[F.max(F.when(F.col("name") == c, F.col("n"))).alias(c) for c in COUNTS])
        now = asking.join(counts, "request_seq", how).withColumns({c: F.coalesce(c, F.lit(0)) for c in COUNTS}).select(
            F.col("request_seq").alias("_seq"), _outcome().alias("_outcome"), F.col("TARGET").alias("_target"))
        now = judged.join(now, F.col("request_seq").eqNullSafe(F.col("_seq")), "left")
        found = (F.col("op") == "UPSERT_ATTENDANCE") & ((F.col("TARGET") > 0) != (F.col("_target") > 0))
        now = now.withColumn("settled", ~F.coalesce((F.col("outcome") != F.col("_outcome")) | found, F.lit(False)))
        now = saved(now.withColumns({"outcome": F.coalesce("_outcome", "outcome"), "TARGET": F.coalesce("_target", "TARGET")}).select(*VERDICT, "settled"), "verdicts")
        judged, changed = now.drop("settled"), now.where("NOT settled")
        if changed.isEmpty():
            verdicts = judged.select(F.col("request_seq").alias("_seq"), "outcome", "TARGET")
            return requests.join(verdicts, F.col("request_seq").eqNullSafe(F.col("_seq"))).drop("_seq")
        again = _asked_again(asked, changed, births, stored)
        held, made = cut_to_keys(stored, "key", again, "key"), cut_to_keys(births, "key", again, "key")
        asking, how = cut_to_keys(requests, "request_seq", again, "seq"), "inner"


def _changed(rows: DataFrame, requests: DataFrame, on: dict[str, str], columns: dict[str, str], only: str = "TRUE", keep_null: bool = True) -> DataFrame:
    """``rows`` with the values of the last of ``requests`` after each row's ``request_seq``, which then becomes that request's.

    ``on`` and ``columns`` map the rows' columns to those of the requests. With
    ``keep_null`` a NULL argument is written; otherwise it leaves the value.
    """
    given = lambda v: F.col("request_seq") if keep_null else F.when(F.col(v).isNotNull(), F.col("request_seq"))
    last = requests.groupBy(*[F.col(v).alias(f"_on_{c}") for c, v in on.items()]).agg(
        *[F.max_by(v, given(v)).alias(f"_new_{c}") for c, v in columns.items()], *[F.max(given(v)).alias(f"_seq_{c}") for c, v in columns.items()])
    joined = rows.join(last, reduce(Column.__and__, [F.expr(only), *[F.col(c) == F.col(f"_on_{c}") for c in on]]), "left")
    later = lambda c: F.coalesce(F.col(f"_seq_{c}") > F.col("request_seq"), F.lit(False))
    values = {c: F.when(later(c), F.col(f"_new_{c}")).otherwise(F.col(c)) for c in columns}
    return joined.withColumns(values | {"request_seq": F.greatest("request_seq", *[f"_seq_{c}" for c in columns])}).select(*rows.columns)


def apply_requests(tables, with_logs: bool = True) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Every request with its outcome, and all tables as the last request leaves them, ``users`` included.

    The audit log can be left out where no request concerns payroll rows or removes employees.
    """
    judged = saved(judge_requests(tables), "judged")
    adds, removals = accepted_changes(judged)
    removals = saved(removals, "removals")
    accepted = judged.where("outcome = 'ACCEPTED'")
    of = lambda op: accepted.where(F.col("op") == op)
    new = added_rows(adds)
    owned = [rows.select(F.col("request_seq").alias("born"), keys_of(t, OWNERS).alias("owners")) for t, rows in new.items() if t in OWNERS]
    ended = saved(with_ends(reduce(DataFrame.unionByName, owned).distinct(), removals).where("died IS NOT NULL").select(F.col("born").alias("request_seq"), "died"), "removed-rows")
    out = {}
    for name, rows in new.items():
        kept = rows.join(ended, "request_seq", "left_anti")
        if name != "users":
            stored = tables[name].withColumn("request_seq", F.lit(STORED).cast("long"))
            for op, owner in zip(("DELETE_EMPLOYEE", {"employee_allowances": "DELETE_ALLOWANCE", "payroll_summary": "DELETE_PAYROLL"}.get(name)), OWNERS.get(name, []), strict=False):
                gone = of(op).select(*[F.col(v).alias(f"_gone{i}") for i, v in enumerate(DELETES[op][1:])]).distinct()
                stored = stored.join(gone, reduce(Column.__and__, [F.col(c) == F.col(f"_gone{i}") for i, c in enumerate(owner[1:])]), "left_anti")
            if name == "attendance_records":
                kept = assign_ids(kept.drop("attendance_id"), "request_seq", next_id(tables[name], "attendance_id", ATTENDANCE_START), "attendance_id")
            kept = stored.unionByName(kept)
        out[name] = kept
    employee = {"employee_id": "employee_id", "fk_company_id": "company_id"}
    child = {"fk_employee_id": "employee_id", "fk_company_id": "company_id"}
    days = {"worked_days": "worked_days", "overtime_hours": "overtime_hours"}
    out["employees"] = _changed(out["employees"], of("REASSIGN_EMPLOYEE"), employee, {"fk_department_id": "department_id", "fk_job_title_id": "job_title_id"})
    out["employee_contracts"] = _changed(out["employee_contracts"], of("REVISE_CONTRACT"), child,
                                         {"salary_multiplier": "salary_multiplier", "additional_fixed_salary": "amount"}, "is_active = 1")
    month = {"fk_employee_id": "employee_id", "record_month": "period_month", "record_year": "period_year"}
    out["attendance_records"] = _changed(out["attendance_records"], of("UPSERT_ATTENDANCE"), month, days)
    out["attendance_records"] = _changed(out["attendance_records"], of("CORRECT_ATTENDANCE"), {"attendance_id": "attendance_id", **child}, days)
    for figure in FIGURES:
        out["payroll_summary"] = _changed(out["payroll_summary"].withColumn("_born", F.col("request_seq")), of("AMEND_PAYROLL"), {"payroll_id": "payroll_id"},
                                          {figure: figure}, keep_null=False).withColumn("request_seq", F.col("_born")).drop("_born")
    if with_logs:
        out["payroll_logs"] = _replayed_logs(tables, accepted, new["payroll_summary"].join(ended, "request_seq", "left"), removals)
    return judged, {name: rows.drop("request_seq") for name, rows in out.items()}


def _replayed_logs(tables, accepted: DataFrame, new_payroll: DataFrame, removals: DataFrame) -> DataFrame:
    """The audit log after all requests: one row for each payroll row stored, amended or removed, and no logs that a later removal purges.

    A cancelled payroll row takes the logs under its tenant along, one that goes
    with its employee takes all its logs.
    """
    stored, logs = tables["payroll_summary"], tables["payroll_logs"]
    owners = keys_of("payroll_summary", OWNERS).alias("owners")
    lives = stored.select("payroll_id", "fk_company_id", F.lit(STORED).cast("long").alias("born"), owners)
    removed = reduce(DataFrame.union, [cut_to_keys(lives.withColumn("_owner", F.get("owners", F.lit(i))), "_owner", removals, "key").drop("_owner") for i in (0, 1)]).distinct()
    removed = with_ends(removed, removals).where("died IS NOT NULL").select("payroll_id", "fk_company_id", "died")
    removed = removed.unionByName(new_payroll.where("died IS NOT NULL").select("payroll_id", "fk_company_id", "died")).distinct()
    requests = accepted.select(F.col("request_seq").alias("died"), "received_at", (F.col("op") == "DELETE_PAYROLL").alias("alone"))
    removed = saved(removed.join(requests, "died"), "removed-payroll")

    amended = accepted.where("op = 'AMEND_PAYROLL'").select("payroll_id", "request_seq", "received_at", F.lit(None).cast("long").alias("fk_company_id"), F.lit(True).alias("amends"))
    known = cut_to_keys(stored, "payroll_id", amended, "payroll_id").select("payroll_id", F.lit(STORED).cast("long").alias("request_seq"), "fk_company_id")
    known = known.unionByName(new_payroll.select("payroll_id", "request_seq", "fk_company_id"))
    amended = running_last(amended.unionByName(known, allowMissingColumns=True), "payroll_id", "request_seq", ["fk_company_id"], F.lit(True)).where("amends")

    event = lambda rows, seq, company, action: rows.select(F.col(seq).alias("request_seq"), F.col("payroll_id").alias("fk_payroll_id"), F.col(company).alias("fk_company_id"),
                                                           F.lit(None).cast("long").alias("fk_user_id"), F.lit(action).alias("action_type"), F.col("received_at").alias("action_timestamp"))
    events = reduce(DataFrame.unionByName, [event(accepted.where("op = 'ADD_PAYROLL'"), "request_seq", "company_id", ACTION_INSERT),
                                            event(amended, "request_seq", "_run_fk_company_id", ACTION_UPDATE), event(removed, "died", "fk_company_id", ACTION_DELETE)])
    purges = removed.groupBy(F.col("payroll_id").alias("_all")).agg(F.max(F.when(~F.col("alone"), F.col("died"))).alias("_all_until"))
    own = removed.where("alone").groupBy(F.col("payroll_id").alias("_own"), F.col("fk_company_id").alias("_tenant")).agg(F.max("died").alias("_own_until"))

    def kept(rows: DataFrame) -> DataFrame:
        joined = rows.join(purges, F.col("fk_payroll_id") == F.col("_all"), "left").join(own, (F.col("fk_payroll_id") == F.col("_own")) & (F.col("fk_company_id") == F.col("_tenant")), "left")
        return joined.where("request_seq >= coalesce(greatest(_all_until, _own_until), request_seq)").select(*rows.columns)

    place = F.row_number().over(Window.partitionBy("request_seq").orderBy("fk_payroll_id"))  # the payroll rows of one employee
    added = assign_ids(kept(events).withColumn("_order", F.col("request_seq") * F.lit(1 << 20) + place), "_order", next_id(logs, "log_id", LOG_START), "log_id")
    return kept(logs.withColumn("request_seq", F.lit(STORED).cast("long"))).unionByName(added.drop("_order"))

"""Updates, upserts and deletes requested by the change feed, guarded by tenant.

Plain Parquet tables cannot be updated in place, so every operation returns
the new form of the tables it touches. Requests are checked against the stored
tables; several accepted changes of one row apply in request_seq order, so the
last one wins. A delete is accepted once per row; a repeat finds nothing left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paygrid.operators.feed import Applied, asked_rows, first_of, requests_of
from paygrid.operators.ids import assign_ids, next_id
from paygrid.operators.joins import cut_to_keys, has_key, lookup_join


def _split(r: DataFrame, cols) -> Applied:
    return Applied(
        result=r.select(*cols, "outcome"),
        rejects=r.where(F.col("outcome") != F.lit("ACCEPTED")).select("request_seq", "op", "outcome"),
        checked=r)


def _latest(accepted: DataFrame, key: str, cols) -> DataFrame:
    """The values of the last accepted request per target key."""
    return (accepted.groupBy(F.col(key).alias("_uk"))
            .agg(F.max_by(F.struct(*cols), F.col("request_seq")).alias("_u"))
            .select("_uk", *[F.col(f"_u.{c}").alias(f"_new_{c}") for c in cols]))


def _overwrite(table: DataFrame, key: str, updates: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rows of table with mapped columns replaced where a row's key has an update (NULL included)."""
    cols = table.columns
    j = table.join(updates.withColumn("_hit", F.lit(True)), table[key] == updates["_uk"], "left")
    sets = {c: F.when(F.col("_hit"), F.col(f"_new_{src}")).otherwise(F.col(c)) for c, src in mapping.items()}
    return j.withColumns(sets).select(*cols)


# ---------------------------------------------------------------- updates

def reassign_employees(tables) -> Applied:
    r = requests_of(tables["hr_requests"], "REASSIGN_EMPLOYEE")
    emp = tables["employees"]
    asked = lambda table, column: asked_rows(tables, table, column, column, "REASSIGN_EMPLOYEE")
    r = has_key(r, asked("employees", "employee_id"), [("employee_id", "employee_id"), ("company_id", "fk_company_id")], "_match")
    r = has_key(r, asked("departments", "department_id"), [("department_id", "department_id")], "_dept")
    r = has_key(r, asked("job_titles", "job_title_id"), [("job_title_id", "job_title_id")], "_title")
    r = r.withColumn("outcome", first_of([
        ("-20001", ~F.col("_match")),
        ("NULL_VALUE", F.col("department_id").isNull() | F.col("job_title_id").isNull()),
        ("UNKNOWN_PARENT", ~F.col("_dept") | ~F.col("_title")),
    ]))
    out = _split(r, ["request_seq", "employee_id", "department_id", "job_title_id"])
    upd = _latest(out.accepted(), "employee_id", ["department_id", "job_title_id"])
    out.tables["employees"] = _overwrite(emp, "employee_id", upd, {
        "fk_department_id": "department_id", "fk_job_title_id": "job_title_id"})
    return out


def revise_contracts(tables) -> Applied:
    r = requests_of(tables["hr_requests"], "REVISE_CONTRACT")
    c = tables["employee_contracts"]
    active = asked_rows(tables, "employee_contracts", "fk_employee_id", "employee_id", "REVISE_CONTRACT").where(F.col("is_active") == F.lit(1))
    n = active.groupBy(F.col("fk_employee_id").alias("_ce"), F.col("fk_company_id").alias("_cc")).agg(
        F.count(F.lit(1)).alias("_n"))
    r = r.join(n, (r["employee_id"] == n["_ce"]) & (r["company_id"] == n["_cc"]), "left")
    r = r.withColumn("outcome", first_of([("-20002", F.col("_n").isNull())]))
    r = r.withColumns({
        "contracts_updated": F.when(F.col("outcome") == F.lit("ACCEPTED"), F.col("_n")).otherwise(F.lit(0)).cast("long"),
        "additional_fixed_salary": F.col("amount"),
    })
    out = _split(r, ["request_seq", "employee_id", "contracts_updated", "salary_multiplier", "additional_fixed_salary"])
    acc = out.accepted()
    upd = (acc.groupBy(F.col("employee_id").alias("_ue"), F.col("company_id").alias("_uc"))
           .agg(F.max_by(F.struct("salary_multiplier", "additional_fixed_salary"), F.col("request_seq")).alias("_u")))
    cols = c.columns
    j = c.join(upd, (c["fk_employee_id"] == upd["_ue"]) & (c["fk_company_id"] == upd["_uc"])
               & (c["is_active"] == F.lit(1)), "left")
    hit = F.col("_ue").isNotNull()
    out.tables["employee_contracts"] = j.withColumns({
        "salary_multiplier": F.when(hit, F.col("_u.salary_multiplier")).otherwise(F.col("salary_multiplier")),
        "additional_fixed_salary": F.when(hit, F.col("_u.additional_fixed_salary")).otherwise(
            F.col("additional_fixed_salary")),
    }).select(*cols)
    return out


def correct_attendance(tables) -> Applied:
    r = requests_of(tables["hr_requests"], "CORRECT_ATTENDANCE")
    a = tables["attendance_records"]
    r = has_key(r, asked_rows(tables, "attendance_records", "attendance_id", "attendance_id", "CORRECT_ATTENDANCE"), [("attendance_id", "attendance_id"), ("employee_id", "fk_employee_id"),
                       ("company_id", "fk_company_id")], "_match")
    r = r.withColumn("outcome", first_of([("-20003", ~F.col("_match"))]))
    out = _split(r, ["request_seq", "attendance_id", "worked_days", "overtime_hours"])
    upd = _latest(out.accepted(), "attendance_id", ["worked_days", "overtime_hours"])
    out.tables["attendance_records"] = _overwrite(a, "attendance_id", upd, {
        "worked_days": "worked_days", "overtime_hours": "overtime_hours"})
    return out


def upsert_attendance(tables) -> Applied:
    """Update the employee's row for the month, or insert one; the tenant is not part of the match."""
    r = requests_of(tables["hr_requests"], "UPSERT_ATTENDANCE")
    a = tables["attendance_records"]
    r = has_key(r, asked_rows(tables, "employees", "employee_id", "employee_id", "UPSERT_ATTENDANCE"), [("employee_id", "employee_id")], "_emp")
    stored = asked_rows(tables, "attendance_records", "fk_employee_id", "employee_id", "UPSERT_ATTENDANCE").groupBy(F.col("fk_employee_id").alias("_ae"), F.col("record_month").alias("_am"),
                       F.col("record_year").alias("_ay")).agg(F.count(F.lit(1)).alias("_matched"))
    r = r.join(stored, (r["employee_id"] == stored["_ae"]) & (r["period_month"] == stored["_am"])
               & (r["period_year"] == stored["_ay"]), "left")
    keys = ["employee_id", "period_month", "period_year"]
    inserting = r.where(F.col("_matched").isNull() & F.col("company_id").isNotNull()
                        & F.col("employee_id").isNotNull() & F.col("period_month").isNotNull()
                        & F.col("period_year").isNotNull() & F.col("_emp"))
    first_insert = inserting.groupBy(*[F.col(k).alias(f"_i{k}") for k in keys]).agg(
        F.min("request_seq").alias("_first_insert"))
    r = r.join(first_insert, reduce(lambda x, y: x & y, [r[k] == first_insert[f"_i{k}"] for k in keys]), "left")
    r = r.withColumn("outcome", first_of([
        ("NULL_VALUE", F.col("employee_id").isNull() | F.col("period_month").isNull() | F.col("period_year").isNull()),
        ("UNKNOWN_PARENT", ~F.col("_emp")),
        ("NULL_TENANT", F.col("_matched").isNull()
         & (F.col("_first_insert").isNull() | (F.col("request_seq") < F.col("_first_insert")))),
    ]))
    out = _split(r, ["request_seq", "employee_id", "period_month", "period_year", "worked_days", "overtime_hours"])
    acc = out.accepted()
    per_key = (acc.groupBy(*keys).agg(
        F.max_by(F.struct("worked_days", "overtime_hours"), F.col("request_seq")).alias("_u"),
        F.min_by(F.col("company_id"), F.col("request_seq")).alias("_company"),
        F.min("request_seq").alias("_seq"),
        F.max("_matched").alias("_matched")))
    result = per_key.select(
        "employee_id", F.col("period_month").alias("record_month"), F.col("period_year").alias("record_year"),
        F.col("_u.worked_days").alias("worked_days"), F.col("_u.overtime_hours").alias("overtime_hours"),
        F.col("_matched").isNull().alias("inserted"),
        F.coalesce("_matched", F.lit(0)).cast("long").alias("matched_rows"), "_company", "_seq")
    out.result = result.drop("_company", "_seq")
    cols = a.columns
    upd = result.where(~F.col("inserted"))
    j = a.join(upd.select(F.col("employee_id").alias("_ue"), F.col("record_month").alias("_um"),
                          F.col("record_year").alias("_uy"), F.col("worked_days").alias("_wd"),
                          F.col("overtime_hours").alias("_oh")),
               (a["fk_employee_id"] == F.col("_ue")) & (a["record_month"] == F.col("_um"))
               & (a["record_year"] == F.col("_uy")), "left")
    hit = F.col("_ue").isNotNull()
    updated = j.withColumns({
        "worked_days": F.when(hit, F.col("_wd")).otherwise(F.col("worked_days")),
        "overtime_hours": F.when(hit, F.col("_oh")).otherwise(F.col("overtime_hours")),
    }).select(*cols)
    new_rows = assign_ids(result.where(F.col("inserted")), "_seq", next_id(a, "attendance_id", 10000), "attendance_id")
    new_rows = new_rows.select("attendance_id", F.col("employee_id").alias("fk_employee_id"),
                               F.col("_company").alias("fk_company_id"), "record_month", "record_year",
                               "worked_days", "overtime_hours")
    out.tables["attendance_records"] = updated.unionByName(new_rows)
    out.appended["attendance_records"] = new_rows
    return out


FIGURES = ("gross_salary", "net_salary", "total_tax", "payment_status")

# Rows of one key are scanned in ranges of 2**SCAN_CHUNK_BITS consecutive order values.
SCAN_CHUNK_BITS = 16


def running_last(df: DataFrame, key: str, order: str, cols, counts: Column,
                 chunk_bits: int = SCAN_CHUNK_BITS) -> DataFrame:
    """Add ``_run_{c}``: the last non-NULL ``c`` among counted rows of the same key, up to this row.

    ``order`` must be unique. A plain window per key would sort a key's rows in
    one task, however many there are. Instead each key's rows are cut into
    ranges of ``order`` values: a small table of per-range last values gets a
    window per key (a key has far fewer ranges than rows), which gives each
    range the value carried in from earlier ranges, and each range is then
    scanned by its own window starting from that carry.
    """
    chunk = F.shiftright(F.col(order).cast("long"), chunk_bits)
    df = df.withColumn("_chunk", chunk)
    per_chunk = df.groupBy(F.col(key).alias("_ck"), F.col("_chunk").alias("_cc")).agg(*[
        F.max_by(F.col(c), F.when(counts & F.col(c).isNotNull(), F.col(order))).alias(f"_cl_{c}") for c in cols])
    before = Window.partitionBy("_ck").orderBy("_cc").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select("_ck", "_cc", *[
        F.last(f"_cl_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in cols])
    df = lookup_join(df, carry, [(key, "_ck"), ("_chunk", "_cc")], "left", null_safe=True)
    upto = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumns({
        f"_run_{c}": F.coalesce(F.last(F.when(counts, F.col(c)), ignorenulls=True).over(upto), F.col(f"_carry_{c}"))
        for c in cols})
    return df.drop("_chunk", "_ck", "_cc", *[f"_carry_{c}" for c in cols])


def amend_payrolls(tables) -> Applied:
    """Replace each non-NULL figure of the named payroll row; others stay as stored."""
    r = requests_of(tables["hr_requests"], "AMEND_PAYROLL")
    p = tables["payroll_summary"]
    stored = asked_rows(tables, "payroll_summary", "payroll_id", "payroll_id", "AMEND_PAYROLL").select(F.col("payroll_id").alias("_pid"), F.col("fk_company_id").alias("stored_company_id"),
                      *[F.col(c).alias(f"_s_{c}") for c in FIGURES]).dropDuplicates(["_pid"])
    r = r.join(stored, r["payroll_id"] == stored["_pid"], "left")
    r = r.withColumn("outcome", first_of([("NOT_FOUND", F.col("_pid").isNull())]))
    acc = F.col("outcome") == F.lit("ACCEPTED")
    r = running_last(r, "payroll_id", "request_seq", FIGURES, acc)
    r = r.withColumns({
        f"_after_{c}": F.when(acc, F.coalesce(F.col(f"_run_{c}"), F.col(f"_s_{c}"))) for c in FIGURES})
    view = r.select("request_seq", "op", "payroll_id", "received_at", "acting_user_id", "stored_company_id", "outcome",
                    *[F.col(f"_after_{c}").alias(c) for c in FIGURES])
    out = _split(view, ["request_seq", "payroll_id", *FIGURES])
    final = _latest(out.accepted(), "payroll_id", list(FIGURES))
    out.tables["payroll_summary"] = _overwrite(p, "payroll_id", final, {c: c for c in FIGURES})
    return out


# ---------------------------------------------------------------- deletes

def _first_match(r: DataFrame, key: str, flag: str) -> DataFrame:
    """Among requests that match a stored row, flag the first per key; later ones find nothing left."""
    m = r.where(F.col("_match"))
    first = m.groupBy(F.col(key).alias("_fk")).agg(F.min("request_seq").alias("_first_seq"))
    r = lookup_join(r, first, [(key, "_fk")], "left")
    return r.withColumn(flag, F.col("_match") & (F.col("request_seq") == F.col("_first_seq"))).drop("_fk", "_first_seq")


def _count_by(df: DataFrame, cols: dict[str, str], name: str) -> DataFrame:
    return df.groupBy(*[F.col(c).alias(a) for c, a in cols.items()]).agg(F.count(F.lit(1)).alias(name))


def delete_allowances(tables) -> Applied:
    r = requests_of(tables["hr_requests"], "DELETE_ALLOWANCE")
    a = tables["employee_allowances"]
    n = _count_by(asked_rows(tables, "employee_allowances", "emp_allowance_id", "allowance_id", "DELETE_ALLOWANCE"), {"emp_allowance_id": "_ai", "fk_company_id": "_ac"}, "_n")
    r = r.join(n, (r["allowance_id"] == n["_ai"]) & (r["company_id"] == n["_ac"]), "left")
    r = r.withColumn("_match", F.col("_n").isNotNull())
    r = _first_match(r, "allowance_id", "_take")
    r = r.withColumn("outcome", first_of([("-20005", ~F.col("_take"))]))
    r = r.withColumn("removed_rows", F.when(F.col("_take"), F.col("_n")).otherwise(F.lit(0)).cast("long"))
    out = _split(r, ["request_seq", "allowance_id", "removed_rows"])
    out.result = out.result.select("request_seq", "allowance_id", "outcome", "removed_rows")
    gone = out.accepted().select(F.col("allowance_id").alias("_gi"), F.col("company_id").alias("_gc"))
    out.tables["employee_allowances"] = a.join(
        gone, (a["emp_allowance_id"] == gone["_gi"]) & (a["fk_company_id"] == gone["_gc"]), "left_anti")
    return out


def delete_payrolls(tables) -> Applied:
    r = requests_of(tables["hr_requests"], "DELETE_PAYROLL")
    p, logs = tables["payroll_summary"], tables["payroll_logs"]
    r = has_key(r, asked_rows(tables, "payroll_summary", "payroll_id", "payroll_id", "DELETE_PAYROLL"),
                [("payroll_id", "payroll_id"), ("company_id", "fk_company_id")], "_match")
    r = _first_match(r, "payroll_id", "_take")
    nl = _count_by(asked_rows(tables, "payroll_logs", "fk_payroll_id", "payroll_id", "DELETE_PAYROLL"), {"fk_payroll_id": "_lp", "fk_company_id": "_lc"}, "_nl")
    r = r.join(nl, (r["payroll_id"] == nl["_lp"]) & (r["company_id"] == nl["_lc"]), "left")
    r = r.withColumn("outcome", first_of([("-20006", ~F.col("_take"))]))
    r = r.withColumn("removed_logs", F.when(F.col("_take"), F.coalesce("_nl", F.lit(0))).otherwise(F.lit(0)).cast("long"))
    r = r.withColumn("stored_company_id", F.col("company_id"))
    out = _split(r, ["request_seq", "payroll_id", "removed_logs"])
    out.result = out.result.select("request_seq", "payroll_id", "outcome", "removed_logs")
    gone = out.accepted().select(F.col("payroll_id").alias("_gi"), F.col("company_id").alias("_gc"))
    out.tables["payroll_summary"] = p.join(
        gone, (p["payroll_id"] == gone["_gi"]) & (p["fk_company_id"] == gone["_gc"]), "left_anti")
    out.tables["payroll_logs"] = logs.join(
        gone, (logs["fk_payroll_id"] == gone["_gi"]) & (logs["fk_company_id"] == gone["_gc"]), "left_anti")
    return out


CHILDREN = ("employee_contracts", "attendance_records", "employee_allowances", "employee_deductions", "payroll_summary")
_COUNT_NAMES = {"employee_contracts": "removed_contracts", "attendance_records": "removed_attendance",
                "employee_allowances": "removed_allowances", "employee_deductions": "removed_deductions",
                "payroll_summary": "removed_payrolls"}


def delete_employees(tables) -> Applied:
    """Delete employees with their contracts, attendance, ledger, payroll and that payroll's logs."""
    r = requests_of(tables["hr_requests"], "DELETE_EMPLOYEE")
    emp = tables["employees"]
    # Only rows of requested employees matter: each table is cut down to them before any shuffle.
    of_asked = lambda table, column: asked_rows(tables, table, column, "employee_id", "DELETE_EMPLOYEE")
    r = has_key(r, of_asked("employees", "employee_id"), [("employee_id", "employee_id"), ("company_id", "fk_company_id")], "_match")
    tenants = of_asked("employees", "employee_id").select(F.col("employee_id").alias("_te"), F.col("fk_company_id").alias("_tc"))
    foreign = []
    for child in CHILDREN:
        c = of_asked(child, "fk_employee_id").select(
            F.col("fk_employee_id").alias("_ce"), F.col("fk_company_id").alias("_cc")).distinct()
        foreign.append(c)
    kids = reduce(lambda x, y: x.unionByName(y), foreign).distinct()
    crossing = (kids.join(tenants, kids["_ce"] == tenants["_te"], "inner")
                .where(F.col("_cc") != F.col("_tc")).select(F.col("_ce").alias("_xe")).distinct())
    r = has_key(r, crossing, [("employee_id", "_xe")], "_child_elsewhere")
    blocked = F.col("_match") & F.col("_child_elsewhere")
    r = r.withColumn("_blocked", blocked).withColumn("_match", F.col("_match") & ~F.col("_child_elsewhere"))
    r = _first_match(r, "employee_id", "_take")
    r = r.withColumn("outcome", first_of([
        ("CHILD_EXISTS", F.col("_blocked")),
        ("-20004", ~F.col("_take")),
    ]))
    victims = r.where(F.col("outcome") == F.lit("ACCEPTED")).select(
        F.col("employee_id").alias("_ve"), F.col("company_id").alias("_vc"))
    counts = r
    for child in CHILDREN:
        n = _count_by(of_asked(child, "fk_employee_id"),
                      {"fk_employee_id": f"_{child}_e", "fk_company_id": f"_{child}_c"}, f"_{child}_n")
        counts = counts.join(n, (counts["employee_id"] == n[f"_{child}_e"]) & (counts["company_id"] == n[f"_{child}_c"]),
                             "left")
    removed_pay = of_asked("payroll_summary", "fk_employee_id").join(
        victims, (F.col("fk_employee_id") == F.col("_ve")) & (F.col("fk_company_id") == F.col("_vc")), "inner"
    ).select("payroll_id", "fk_company_id", F.col("_ve").alias("_pe")).dropDuplicates(["payroll_id"])
    logs = tables["payroll_logs"]
    log_counts = (cut_to_keys(logs, "fk_payroll_id", removed_pay, "payroll_id").join(removed_pay.select(F.col("payroll_id").alias("_rp"), "_pe"),
                            F.col("fk_payroll_id") == F.col("_rp"), "inner")
                  .groupBy(F.col("_pe").alias("_le")).agg(F.count(F.lit(1)).alias("_nl")))
    counts = counts.join(log_counts, counts["employee_id"] == log_counts["_le"], "left")
    take = F.col("outcome") == F.lit("ACCEPTED")
    counts = counts.withColumns({
        name: F.when(take, F.coalesce(F.col(f"_{child}_n"), F.lit(0))).otherwise(F.lit(0)).cast("long")
        for child, name in _COUNT_NAMES.items()}).withColumn(
        "removed_logs", F.when(take, F.coalesce("_nl", F.lit(0))).otherwise(F.lit(0)).cast("long"))
    out = _split(counts, ["request_seq", "employee_id", *_COUNT_NAMES.values(), "removed_logs"])
    out.result = out.result.select("request_seq", "employee_id", "outcome", *_COUNT_NAMES.values(), "removed_logs")
    out.tables["employees"] = emp.join(
        victims, (emp["employee_id"] == victims["_ve"]) & (emp["fk_company_id"] == victims["_vc"]), "left_anti")
    for child in CHILDREN:
        t = tables[child]
        out.tables[child] = t.join(
            victims, (t["fk_employee_id"] == victims["_ve"]) & (t["fk_company_id"] == victims["_vc"]), "left_anti")
    out.tables["payroll_logs"] = logs.join(
        removed_pay.select(F.col("payroll_id").alias("_rp")), F.col("fk_payroll_id") == F.col("_rp"), "left_anti")
    out.removed = {"payroll_summary": removed_pay.select("payroll_id", "fk_company_id")}
    return out


def purge_rows(payroll_summary: DataFrame, predicate) -> tuple[DataFrame, DataFrame]:
    """Plain delete of the rows a predicate holds for (a NULL predicate keeps the row); no cascade."""
    hit = F.coalesce(predicate, F.lit(False))
    removed = payroll_summary.where(hit).select(
        "payroll_id", F.col("fk_employee_id").alias("employee_id"), F.col("fk_company_id").alias("company_id"))
    return removed, payroll_summary.where(~hit)


def period_predicate(month: int, year: int):
    return (F.col("period_month") == F.lit(month)) & (F.col("period_year") == F.lit(year))

"""The change feed read as a stream, with checkpoints so restarts lose and repeat nothing.

The feed is read from the table's folder as a file stream, without a watermark,
so late requests are never dropped. Each micro-batch is written under its batch
id, so a replayed batch overwrites its own output instead of adding to it.

Validation judges each request by itself. Its stream drops repeated deliveries
by request_seq across micro-batches; the state store keeps the numbers seen.

Attendance opening and audit logs also depend on other requests: of those that
claim one key (an employee id, say) only the earliest can be accepted, and it
may arrive last. More requests can thus undo an acceptance, but never a
rejection. So a micro-batch checks just its own requests against the stored
tables and keeps them with their claims, and whoever reads the result lets the
earliest request of each key win. A batch costs what its requests touch,
however long the feed has run, and no state has to be kept for late requests.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.operators import changes as ch
from paygrid.operators import derived as dv
from paygrid.operators import feed as fd
from paygrid.operators import inserts as ins
from paygrid.session import run_dir
from paygrid.sources.schemas import SCHEMAS
from paygrid.sources.tables import Tables, read_table, table_path

#: A micro-batch takes waiting files of about so many bytes in all. Each one has a fixed cost, so their number must not follow that of the files.
BATCH_SIZE = 256 << 20


def feed_stream(spark: SparkSession, tables_dir: str, ops: tuple[str, ...] | None = None,
                batch_size: int = BATCH_SIZE) -> DataFrame:
    """hr_requests as a stream of rows in file order, as delivered.

    The table may be one Parquet file or a folder of part files; a stream takes
    the former only as a pattern, so the path's last letter is written as one.
    """
    path = table_path(tables_dir, "hr_requests")
    src = (spark.readStream.schema(SCHEMAS["hr_requests"])
           .option("maxBytesPerTrigger", batch_size)
           .parquet(f"{path[:-1]}[{path[-1]}]"))
    return src if ops is None else src.where(F.col("op").isin(*ops))


def _run(stream: DataFrame, work_dir: str, handle) -> None:
    query = (stream.writeStream
             .foreachBatch(handle)
             .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _batch_dir(work_dir: str, part: str, batch_id: int) -> str:
    return os.path.join(work_dir, part, f"batch_id={batch_id}")


def ingest_hr_requests_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Feed validation over the stream; valid and quarantined requests go to separate sinks."""
    work = work_dir or run_dir(spark, "ingest_hr_requests_stream")
    companies = read_table(spark, tables_dir, "companies")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = fd.validate_requests(batch, companies, dedupe=False).persist()
        checked.where(F.col("valid")).write.mode("overwrite").parquet(_batch_dir(work, "valid", batch_id))
        checked.where(~F.col("valid")).write.mode("overwrite").parquet(_batch_dir(work, "quarantine", batch_id))
        checked.unpersist()

    _run(feed_stream(spark, tables_dir).dropDuplicates(["request_seq"]), work, handle)
    out = [spark.read.parquet(os.path.join(work, part)) for part in ("valid", "quarantine")
           if _has_output(spark, os.path.join(work, part))]
    if not out:
        return fd.ingest_result(fd.validate_requests(read_table(spark, tables_dir, "hr_requests").limit(0), companies))
    rows = out[0] if len(out) == 1 else out[0].unionByName(out[1])
    return fd.ingest_result(rows.drop("batch_id"))


def _has_output(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _checked_requests(spark: SparkSession, tables_dir: str, work: str, ops: tuple[str, ...], check) -> DataFrame:
    """All distinct requests of the given operations, each as ``check`` judged it among those of its own micro-batch."""
    checked = os.path.join(work, "checked")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Read back in the caller's session: a stream's own session plans without adaptive execution.
        batch.write.mode("overwrite").parquet(_batch_dir(work, "requests", batch_id))
        requests = spark.read.schema(SCHEMAS["hr_requests"]).parquet(_batch_dir(work, "requests", batch_id))
        check(Tables(spark, tables_dir, hr_requests=requests)).write.mode("overwrite").parquet(_batch_dir(work, "checked", batch_id))

    _run(feed_stream(spark, tables_dir, ops), work, handle)
    if not _has_output(spark, checked):
        return check(Tables(spark, tables_dir, hr_requests=read_table(spark, tables_dir, "hr_requests").limit(0)))
    return fd.distinct_requests(spark.read.parquet(checked).drop("batch_id"))


def open_attendance_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Empty attendance rows for accepted hires, kept current as the feed streams in.

    Ids are given when the result is read, in request order.
    """
    work = work_dir or run_dir(spark, "open_attendance_stream")
    accepted = (F.col("outcome") == "ACCEPTED").alias("accepted")

    def check(tables):
        return ins.add_employees(tables).checked.select("request_seq", "received_at", *_columns(ins.HIRE_KEYS), accepted)

    hires = fd.earliest_claims(_checked_requests(spark, tables_dir, work, ("ADD_EMPLOYEE",), check), ins.HIRE_KEYS)
    return dv.open_attendance(hires.where("accepted"), read_table(spark, tables_dir, "attendance_records"))


def audit_payroll_changes_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Audit log rows for accepted payroll inserts, updates and deletes, kept current as the feed streams in.

    Ids are given when the result is read, in request order.
    """
    work = work_dir or run_dir(spark, "audit_payroll_changes_stream")
    common = ("request_seq", "op", "received_at", "acting_user_id", "payroll_id")
    accepted = (F.col("outcome") == "ACCEPTED").alias("accepted")

    def check(tables):
        inserts = ins.add_payrolls(tables).checked.select(*common, "company_id", "employee_id", "period_month", "period_year", accepted)
        changes = [op(tables).checked.select(*common, "stored_company_id", accepted) for op in (ch.amend_payrolls, ch.delete_payrolls)]
        return inserts.unionByName(changes[0].unionByName(changes[1]), allowMissingColumns=True)

    ops = ("ADD_PAYROLL", "AMEND_PAYROLL", "DELETE_PAYROLL")
    rows = _checked_requests(spark, tables_dir, work, ops, check)
    inserts, updates, deletes = (rows.where(F.col("op") == op) for op in ops)
    events = dv.payroll_events(fd.earliest_claims(inserts, ins.PAYROLL_KEYS).where("accepted"), updates.where("accepted"),
                               fd.earliest_claims(deletes.where("accepted"), [["payroll_id"]]))
    return dv.audit_rows(events, read_table(spark, tables_dir, "payroll_logs"))


def _columns(keys: list[list[str]]) -> list[str]:
    return list(dict.fromkeys(c for key in keys for c in key))

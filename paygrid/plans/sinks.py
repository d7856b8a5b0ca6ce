"""Writing job results as Parquet tables.

Parquet has no multi-table commit, so a job that changes several tables writes
all of them into a new folder, which the caller then adopts as the current
version; a failed job leaves its input as it was. Payroll and attendance are
partitioned by period, so a month's jobs prune every other month's files, and
rows are sorted by tenant and employee within files for row-group skipping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from paygrid.sources.schemas import SCHEMAS

PARTITIONS = {
    "payroll_summary": ("period_year", "period_month"),
    "attendance_records": ("record_year", "record_month"),
}
SORT_KEYS = ("fk_company_id", "fk_employee_id")


def write_table(df: DataFrame, out_dir: str, name: str, mode: str = "errorifexists",
                partition_by: tuple[str, ...] | None = None) -> str:
    path = f"{out_dir.rstrip('/')}/{name}.parquet"
    parts = partition_by if partition_by is not None else PARTITIONS.get(name, ())
    if name in SCHEMAS:
        df = df.select(*SCHEMAS[name].fieldNames())
    sort = [c for c in SORT_KEYS if c in df.columns]
    if sort:
        df = df.sortWithinPartitions(*sort)
    writer = df.write.mode(mode)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
    return path


def write_tables(tables: dict[str, DataFrame], out_dir: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write every table of the mapping into out_dir; returns name -> path."""
    return {name: write_table(df, out_dir, name, mode) for name, df in tables.items()}

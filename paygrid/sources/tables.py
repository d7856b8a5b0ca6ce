"""Typed scans of the payroll tables.

Each table is read with its declared schema, never an inferred one. The file
footers are compared with the declaration first, so a column of another type
fails the job instead of being cast silently.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paygrid.sources.schemas import SCHEMAS, TABLES


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(spark: SparkSession, path: str, name: str) -> None:
    """Fail when the stored columns or types of any part file differ from the declaration.

    Spark reads the footers of all part files in parallel and merges them, which
    fails with CANNOT_MERGE_SCHEMAS on columns of different types. A part file that only lacks a column
    isn't noticed while others have it; its rows get NULL there.
    """
    _compare(name, spark.read.option("mergeSchema", "true").parquet(path).schema)


def check_files(spark: SparkSession, path: str, name: str, at_once: int = 16) -> None:
    """Fail when any part file by itself lacks a column or has one of another type, also one that Spark could widen.

    Columns that the folders are partitioned by are taken from the folder names.
    """
    read = lambda file: spark.read.option("basePath", path).parquet(file).schema if file.rstrip("/") != path else spark.read.parquet(file).schema
    files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    with ThreadPoolExecutor(at_once) as pool:
        for schema in pool.map(read, files if len(files) > 1 else [path]):
            _compare(name, schema)


def _compare(name: str, found: StructType) -> None:
    declared = SCHEMAS[name]
    want = sorted((f.name, f.dataType.simpleString()) for f in declared.fields)
    got = sorted((f.name, f.dataType.simpleString()) for f in found.fields)
    if want != got:
        raise SchemaMismatch(f"{name}: declared {want}, stored {got}")


def read_table(spark: SparkSession, tables_dir: str, name: str, verify: bool = True) -> DataFrame:
    """Read one table with its declared schema."""
    path = table_path(tables_dir, name)
    if verify:
        check_schema(spark, path, name)
    cols = SCHEMAS[name].fieldNames()
    return spark.read.schema(SCHEMAS[name]).parquet(path).select(*cols)


class Tables(dict):
    """Name -> DataFrame, read lazily on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str, verify: bool = True, **overrides: DataFrame):
        super().__init__(overrides)
        self.spark = spark
        self.tables_dir = tables_dir
        self.verify = verify

    def __missing__(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.tables_dir, name, self.verify)
        self[name] = df
        return df

    def with_tables(self, **changed: DataFrame) -> "Tables":
        out = Tables(self.spark, self.tables_dir, self.verify, **dict(self))
        out.update(changed)
        return out


def load_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each payroll table, read with its declared schema after every part file was checked on its own.

    Run it once for each new version of the tables; other jobs only compare the merged schema of all files.
    """
    for name in TABLES:
        check_files(spark, table_path(tables_dir, name), name)
    counts = [
        read_table(spark, tables_dir, name).select(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name in TABLES
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out

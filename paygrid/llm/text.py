"""Running Python functions over texts inside Spark tasks, and splitting texts into words."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from paygrid.session import run_dir


#: Stands for a null doc_id, after all others.
NO_ID = (1 << 63) - 1


def known_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id")


def given_id() -> Column:
    return F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id")


def text_column(function: Callable[..., tuple], returns: str, *inputs: str | Column) -> Column:
    """A struct column with the fields ``returns``, made by ``function`` from each row's inputs.

    String inputs arrive as UTF-8 bytes, so that words can be cut without
    decoding; nulls arrive as None. Values travel in Arrow batches.
    """
    kind = to_arrow_type(StructType.fromDDL(returns))
    if not pa.types.is_struct(kind):
        raise TypeError("returns must list fields")
    names, kinds = [f.name for f in kind], [f.type for f in kind]

    def apply(*columns: pa.Array) -> pa.Array:
        rows = [function(*row) for row in zip(*map(_values, columns), strict=True)]
        filled = zip(*rows, strict=True) if rows else [[] for _ in kinds]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(filled, kinds, strict=True)], names=names)

    def one(a: pa.Array) -> pa.Array:
        return apply(a)

    def two(a: pa.Array, b: pa.Array) -> pa.Array:
        return apply(a, b)

    def three(a: pa.Array, b: pa.Array, c: pa.Array) -> pa.Array:
        return apply(a, b, c)

    made = F.arrow_udf((one, two, three)[len(inputs) - 1], StructType.fromDDL(returns))
    return made.asNondeterministic()(*inputs)  # else a filter on the result would run the function twice


def flat_rows(frame: DataFrame, function: Callable[..., tuple[np.ndarray, ...]], returns: str, batch_rows: int = 1 << 19) -> DataFrame:
    """Rows of the first column of ``frame``, repeated, and one value from each array that ``function`` makes of the other columns."""
    key = frame.schema[0]
    schema = StructType([key, *StructType.fromDDL(returns)])
    kinds = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, made, size = [], [], 0

        def joined() -> pa.RecordBatch:
            lengths = [len(m[0]) for m in made]
            columns = [np.repeat(np.array(keys, kinds[0].type.to_pandas_dtype()), lengths), *(np.concatenate(c) for c in zip(*made, strict=True))]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kinds, strict=True)], schema=kinds)

        for batch in batches:
            for k, *row in zip(*map(_values, batch.columns), strict=True):
                keys.append(k)
                made.append(function(*row))
                size += len(made[-1][0])
                if size >= batch_rows:
                    yield joined()
                    keys, made, size = [], [], 0
        if keys:
            yield joined()

    return frame.mapInArrow(run, schema)


def _values(column: pa.Array) -> Sequence:
    return (column.cast(pa.binary()) if pa.types.is_string(column.type) else column).to_pylist()


def split_words(text: bytes | None) -> list[bytes]:
    """Words between spaces and the control characters tab to carriage return."""
    return text.split() if text else []


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` values, in order."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:n].copy()
    for i in range(1, width):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
        total += hashes[i : i + n]
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(32))


def covered(starts: np.ndarray, width: int | np.ndarray, n: int) -> np.ndarray:
    """Which of n positions lie in a run that begins at one of ``starts``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change[:-1]) > 0


def stored(frame: DataFrame, job: str, large_rows: bool = False) -> DataFrame:
    """Write frame as Parquet to the cluster's shared folder and read it back.

    Later steps then start from the files: they neither repeat the work nor
    depend on executors that hold parts of it. A task holds a whole row group
    while it writes or reads one, by default at least a hundred rows; with
    ``large_rows`` (of megabytes each) every row has its own.
    """
    spark: SparkSession = frame.sparkSession
    path = run_dir(spark, job)
    frame.write.options(**{"parquet.block.row.count.limit": "1"} if large_rows else {}).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)

"""Exact search for the vectors with the largest inner products, by a Voronoi join.

Every vector belongs to the nearest of a few pivots. A summary of the groups,
counts of vectors in rings around each pivot, bounds how far the k-th best
result of any query of a group can lie. A vector is then sent only to the query
groups whose bound it can meet, and each group is solved on its own, in slices
of bounded size.

Inner products aren't distances, but become so with one more component: if all
vectors are lifted to the length of the longest, those nearest to a query are
the ones with the largest products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paygrid.llm.text import stored

PIVOTS = 12
RINGS = 128
QUERY_ROWS = 1 << 13
DATA_ROWS = 1 << 15

#: Vectors whose squared length is beyond this take no part: their scores may not fit 64 bits.
LONGEST = float(1 << 62)


def scaled_vectors(rows: DataFrame, id_column: str, vector: str, scale: float) -> DataFrame:
    """id, x (floor of ``scale`` times each component, as 32-bit integers) and its squared length.

    Vectors that are null, or hold a null or a non-finite component, are left
    out, as are those with components beyond 32 bits. Those shorter than others
    count as filled up with zeros; an empty one is all zeros.
    """
    kind = pa.schema([("id", pa.int64()), ("x", pa.binary()), ("squared", pa.float64())])

    def scale_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for key, v in zip(batch[0].to_pylist(), batch[1], strict=True):
                x = np.floor(scale * v.values.to_numpy(zero_copy_only=False).astype(float)) if v.is_valid else np.array([np.nan])
                if np.all(np.abs(x) < 1 << 31) and x @ x < LONGEST:
                    made.append((key, x.astype("<i4").tobytes(), float(x @ x)))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made, strict=True) if made else ([], [], []), kind, strict=True)], schema=kind)

    wanted = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    return wanted.mapInArrow(scale_all, "id long, x binary, squared double")


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of 64-bit integers, filled up with zeros."""
    return np.frombuffer(b"".join(v.ljust(4 * width, b"\0") for v in vectors.to_pylist()), "<i4").reshape(-1, width).astype(np.int64)


def lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """Rows with one more component, which gives all the same length."""
    return np.column_stack([x, np.sqrt(np.maximum(longest - (x.astype(float) ** 2).sum(1), 0))])


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (x**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Exact integer products; as floating-point numbers while these hold them exactly, which is faster."""
    exact = math.sqrt((queries.astype(float) ** 2).sum(1).max()) * math.sqrt((data.astype(float) ** 2).sum(1).max()) < 1 << 52
    return (queries.astype(float) @ data.astype(float).T).astype(np.int64) if exact else queries @ data.T


def best_of(queries: pa.Table, data: pa.Table, width: int, k: int) -> Iterator[dict]:
    """The k best of ``data`` for every query, without rows that have the query's own id."""
    ids = np.array([i if i is not None else np.iinfo(np.int64).max for i in data["id"].to_pylist()], np.int64)
    order = np.argsort(ids, kind="stable")  # equal scores then rank by id
    ids, vectors = ids[order], matrix(data["x"].combine_chunks(), width)[order]
    names, rows, wanted = queries["id"].to_pylist(), queries["row"].to_pylist(), matrix(queries["x"].combine_chunks(), width)
    for first in range(0, len(names), 128):
        scores = products(wanted[first : first + 128], vectors)
        for name, row, score in zip(names[first : first + 128], rows[first : first + 128], scores, strict=False):
            score = np.where(ids == name, np.iinfo(np.int64).min, score)
            least = np.partition(score, -k)[-k] if k < len(score) else score.min()
            top = np.flatnonzero(score >= least)
            top = top[np.argsort(-score[top], kind="stable")][:k]
            yield from ({"query": name, "row": row, "id": data["id"][int(order[i])].as_py(), "score": int(score[i])} for i in top if ids[i] != name)


def top_products(vectors: DataFrame, is_query: str, k: int, pivots: int = PIVOTS, query_rows: int = QUERY_ROWS, data_rows: int = DATA_ROWS) -> DataFrame:
    """query_id, rank, id and score of the k vectors with the largest inner products for each query.

    ``vectors`` comes from ``scaled_vectors`` and ``is_query`` is a condition on
    its ``id``. A query's candidates are all rows with another id; equal scores
    rank by ascending id, rows without an id last. Copies of a row count once;
    different vectors under one id count each, and as queries each get a ranking.
    Without queries or candidates there are no rows.
    """
    vectors = stored(vectors.dropDuplicates(["id", "x"]), "vectors")
    longest, widest, rows = vectors.agg(F.max("squared"), F.max(F.octet_length("x")), F.count("*")).first()
    if not rows:
        return vectors.limit(0).select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.col("id").alias("score"))
    width = max(widest // 4, 1)
    chosen = vectors.orderBy(F.xxhash64("id"), "x").limit(pivots).select("x").toArrow()["x"].combine_chunks()  # any few will do
    centres = lifted(np.unique(matrix(chosen, width), axis=0), longest)
    ring = 2 * math.sqrt(longest) / RINGS or 1.0

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, asks = matrix(batch["x"], width), batch["asks"].to_numpy(zero_copy_only=False)
            far = distances(np.where(asks[:, None], np.column_stack([x, np.zeros(len(x))]), lifted(x, longest)), centres)
            group = far.argmin(1)
            yield pa.RecordBatch.from_arrays([pa.array(asks), pa.array(group), pa.array(far.min(1) // ring)], names=["asks", "cell", "ring"])

    both = vectors.withColumn("asks", F.explode(F.when(F.expr(is_query), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))))
    counts = both.select("x", "asks").mapInArrow(near, "asks boolean, cell long, ring double").groupBy("asks", "cell", "ring").count()
    summary = counts.toPandas()  # at most two rows for each pivot and ring
    reach, shares = _reach(summary, centres, ring, k), {}
    for cell, n in summary[summary["asks"]].groupby("cell")["count"].sum().items():
        shares[int(cell)] = math.ceil(n / query_rows)  # a full group is split
    offsets = dict(zip(shares, np.cumsum([0, *shares.values()]).tolist(), strict=False))
    slices = math.ceil(rows / data_rows)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, asks = matrix(batch["x"], width), batch["asks"].to_numpy(zero_copy_only=False)
            far, to = distances(lifted(x, longest), centres), []
            cells = distances(np.column_stack([x, np.zeros(len(x))]), centres).argmin(1).tolist()
            for cell, ask, spread, row in zip(cells, asks.tolist(), batch["spread"].to_pylist(), far, strict=True):
                if ask:
                    to.append([offsets[cell] + spread % shares[cell]])
                else:
                    to.append([offsets[c] + i for c in shares if row[c] <= reach[c] for i in range(shares[c])])
            yield pa.RecordBatch.from_arrays([batch["id"], batch["x"], batch["asks"], pa.array(to, pa.list_(pa.int64()))], names=["id", "x", "asks", "to"])

    spread = F.abs(F.hash("x", "id")).cast("long").alias("spread")
    sent = both.select("id", "x", "asks", spread).mapInArrow(send, "id long, x binary, asks boolean, to array<long>").withColumn("group", F.explode("to"))
    queries = sent.filter("asks").select("id", "x", F.xxhash64("x").alias("row"), "group", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    data = sent.filter("not asks").select("id", "x", "group", F.pmod(F.xxhash64("id", "x"), F.lit(slices)).cast("int").alias("slice"))
    kind = pa.schema([(name, pa.int64()) for name in ("query", "row", "id", "score")])

    def solve(queries: pa.Table, data: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(list(best_of(queries, data, width, k)) if len(queries) and len(data) else [], kind)

    found = queries.groupBy("group", "slice").cogroup(data.groupBy("group", "slice")).applyInArrow(solve, "query long, row long, id long, score long")
    place = F.row_number().over(Window.partitionBy("query", "row").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select(F.col("query").alias("query_id"), "rank", "id", "score")


def _reach(summary, centres: np.ndarray, ring: float, k: int) -> dict[int, float]:
    """How far from each pivot a vector can lie and still be among the k best of a query of that pivot's group."""
    data, asking = summary[~summary["asks"]], summary[summary["asks"]]
    cells, outer, counts = data["cell"].to_numpy(), (data["ring"].to_numpy() + 1) * ring, data["count"].to_numpy()
    reach = {}
    for cell, radius in ((asking.groupby("cell")["ring"].max() + 1) * ring).items():
        most = np.linalg.norm(centres[cells] - centres[int(cell)], axis=1) + outer + radius  # from any of its queries to any vector of a ring
        order = np.argsort(most)
        enough = np.searchsorted(np.cumsum(counts[order]), k + 1)  # one of them may be the query itself
        reach[int(cell)] = (most[order][enough] if enough < len(order) else math.inf) + radius + 1e-6 * ring
    return reach


def nearest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector id, the 20 other vectors with the largest inner products."""
    vectors = scaled_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id", "embedding", 64)
    found = top_products(vectors, "id % 20 = 0", 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")

"""Ranked search: the documents that score highest for the terms of each query.

The index holds a row for each block of documents: for every term the documents
that have it and their impacts, and for every pair of frequent terms the highest
joint impact found in the intersection of their lists. A search goes through a
block's lists from the highest possible impact down. Once k documents score more
than the remaining lists can add, only documents that can still reach them are
looked up in those lists. What the rest can add is bounded by pairs where two
frequent terms have one, which is less than the sum of the terms' own maxima.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paygrid.llm.text import given_id, known_id, stored, text_column

BLOCK_DOCUMENTS = 1 << 12
BLOCK_POSTINGS = 1 << 21
PAIRED_TERMS = 48
SLICE_TERMS = 1 << 18

#: Lower-cases A-Z; ASCII characters other than letters and digits separate terms.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))

COUNTS = "ids array<long>, n_terms array<int>, terms array<string>, sizes array<int>, at array<int>, tf array<int>"
INDEX = "ids array<long>, terms array<string>, sizes array<int>, at array<int>, impacts array<int>, tops array<int>, pairs array<long>"


def terms_of(text: bytes | None) -> list[bytes]:
    return text.translate(FOLD).split() if text else []


def row_of(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A batch of one row of arrays."""
    values = (c if isinstance(c, pa.Array) else pa.array(c, f.type.value_type) for c, f in zip(columns, schema, strict=True))
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(v)], v.cast(f.type.value_type)).cast(f.type) for v, f in zip(values, schema, strict=True)], schema=schema)


def counted_blocks(documents: DataFrame, block_documents: int) -> DataFrame:
    """Blocks of documents with their terms' lists; documents without terms are left out."""
    kind = to_arrow_schema(StructType.fromDDL(COUNTS))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, found, counts, size = [], [], [], [], 0
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__

        def block() -> pa.RecordBatch:
            term = np.concatenate(found)
            at = np.repeat(np.arange(len(ids), dtype=np.int32), [len(f) for f in found])
            order = np.argsort(term, kind="stable")
            return row_of(kind, ids, lengths, [t.decode() for t in numbers], np.bincount(term), at[order], np.concatenate(counts)[order])

        for batch in batches:
            for name, text in zip(batch[0].to_pylist(), batch[1].cast(pa.binary()).to_pylist(), strict=True):
                terms = terms_of(text)
                if not terms:
                    continue
                own, tf = np.unique(np.fromiter(map(numbers.__getitem__, terms), np.int64, len(terms)), return_counts=True)
                ids.append(name)
                lengths.append(len(terms))
                found.append(own)
                counts.append(tf)
                size += len(own)
                if len(ids) == block_documents or size >= BLOCK_POSTINGS:
                    yield block()
                    ids, lengths, found, counts, size = [], [], [], [], 0
                    numbers.clear()
        if ids:
            yield block()

    return documents.select(known_id(), "text").mapInArrow(count, COUNTS)


def weights(blocks: DataFrame, terms: DataFrame, n_documents: int) -> DataFrame:
    """``terms`` (with a column ``term``) that occur, with the weight that their rarity gives them."""
    lists = blocks.select(F.explode(F.arrays_zip("terms", "sizes")).alias("l")).select(F.col("l.terms").alias("term"), F.col("l.sizes").alias("df"))
    sums = lists.join(terms.select("term").distinct(), "term").groupBy("term").agg(F.sum("df").alias("df"))
    rarity = F.lit(float(2 * n_documents + 2)) / (2 * F.col("df") + 1).cast("double")
    return terms.join(sums.select("term", F.floor(1000 * F.log(rarity)).cast("long").alias("weight")), "term")


def frequent_terms(blocks: DataFrame) -> DataFrame:
    """The terms that most documents hold, as far as whole blocks show it; which ones they are changes no result."""
    common = F.filter(F.arrays_zip("terms", "sizes"), lambda l: l["sizes"] * 50 >= F.size("ids"))
    lists = blocks.select(F.explode(common).alias("l")).groupBy(F.col("l.terms").alias("term")).agg(F.sum("l.sizes").alias("n"))
    return lists.orderBy(F.desc("n"), "term").limit(PAIRED_TERMS)


def joint_maxima(impacts: np.ndarray) -> np.ndarray:
    """The highest sum of two terms' impacts in any document that has both; ``impacts`` has a row for each term."""
    best = np.zeros((len(impacts), len(impacts)), np.int64)
    for i, own in enumerate(impacts):
        shared = np.flatnonzero(own)
        if len(shared):
            others = impacts[:, shared]
            best[i] = np.where(others > 0, others + own[shared], 0).max(1)
    return best


class Index:
    """Blocks of impact lists and what is needed to search them."""

    def __init__(self, documents: DataFrame, block_documents: int = BLOCK_DOCUMENTS):
        """Index all ``documents`` in the shared folder; those without text have no terms and aren't found."""
        counts = stored(counted_blocks(documents, block_documents), "term-counts", large_rows=True)
        self.n_documents, n_terms = counts.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0)), F.sum(F.aggregate("n_terms", F.lit(0).cast("long"), lambda a, b: a + b))).first()
        self.paired = {r["term"]: r["weight"] for r in weights(counts, frequent_terms(counts), self.n_documents).collect()}
        self.blocks = stored(self._with_impacts(counts, n_terms or 1), "index", large_rows=True)

    def _with_impacts(self, counts: DataFrame, n_terms: int) -> DataFrame:
        kind, n_documents, paired = to_arrow_schema(StructType.fromDDL(INDEX)), self.n_documents, self.paired

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, lengths, terms, sizes, at, tf in zip(*batch.columns, strict=True):
                    n, at, tf = (a.values.to_numpy().astype(np.int64) for a in (lengths, at, tf))
                    length = 100 - 50 + 50 * n * n_documents // n_terms
                    impacts = 1_000_000_000 * tf // (1000 * tf + 20 * length[at])
                    ends = np.cumsum(sizes.values.to_numpy().astype(np.int64))
                    starts = np.concatenate(([0], ends[:-1]))
                    frequent = np.zeros((len(paired), len(n)), np.int64)
                    for row, where, weight in zip(frequent, pc.index_in(pa.array(list(paired), pa.string()), terms.values).to_pylist(), paired.values(), strict=True):
                        if where is not None:
                            own = slice(starts[where], ends[where])
                            row[at[own]] = weight * impacts[own]
                    yield row_of(kind, ids.values, terms.values, sizes.values, at, impacts, np.maximum.reduceat(impacts, starts), joint_maxima(frequent).ravel())

        return counts.mapInArrow(add, INDEX)

    def search(self, queries: DataFrame, key: str, k: int, slice_terms: int = SLICE_TERMS) -> DataFrame:
        """``key``, rank, doc_id and score of the k documents that score highest for each query, if above 0.

        ``queries`` has columns ``key`` and ``term``; a term repeated in a query
        counts once. Equal scores rank by ascending doc_id, null last; documents
        that share an id each have their own rank. Queries are searched in slices
        of about ``slice_terms`` terms, which bounds what a worker holds.
        """
        known = stored(weights(self.blocks, queries.select(F.col(key).alias("key"), "term").distinct(), self.n_documents), "queries")
        slices = max(1, math.ceil(known.count() / slice_terms))
        found = None
        for i in range(slices):
            part = stored(self._search_slice(known.filter(F.pmod(F.xxhash64("key"), F.lit(slices)) == i), k), "found")
            found = part if found is None else found.unionByName(part)
        place = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", place).filter(F.col("rank") <= k).select(F.col("key").alias(key), "rank", given_id(), "score")

    def _search_slice(self, terms: DataFrame, k: int) -> DataFrame:
        schema = StructType([terms.schema["key"], *StructType.fromDDL("id long, score long")])
        kind, pairs = to_arrow_schema(schema), {t: i for i, t in enumerate(self.paired)}
        queries = defaultdict(list)
        for row in terms.toLocalIterator():
            queries[row["key"]].append((row["term"], row["weight"]))
        shared = terms.sparkSession.sparkContext.broadcast(dict(queries))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = sorted({t for query in shared.value.values() for t, _ in query})
            for batch in batches:
                for columns in zip(*batch.columns, strict=True):
                    block = Block(*(c.values for c in columns), names, pairs)
                    found = [(key, *hit) for key, query in shared.value.items() for hit in block.best(query, k)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True) if found else ([], [], []), kind, strict=True)], schema=kind)

        return self.blocks.mapInArrow(search, schema)


class Block:
    """One block of the index, read for the terms ``names``."""

    def __init__(self, ids, terms, sizes, at, impacts, tops, pairs, names: list[str], paired: dict[str, int]):
        self.ids, self.at, self.impacts, self.tops = (a.to_numpy() for a in (ids, at, impacts, tops))
        self.ends = np.cumsum(sizes.to_numpy(), dtype=np.int64)
        self.sizes, self.paired = sizes.to_numpy(), paired
        self.joint = pairs.to_numpy().reshape(len(paired), len(paired))
        self.where = dict(zip(names, pc.index_in(pa.array(names, pa.string()), terms).to_pylist(), strict=True))

    def rest(self, query: list[tuple[int, str, int, int]]) -> list[int]:
        """What the lists from each one on can add to any document: alone, or two neighbours as a pair."""
        bounds = [0, 0]
        for i in range(len(query) - 1, -1, -1):
            least = query[i][0] + bounds[-1]
            if i + 1 < len(query) and query[i][1] in self.paired and query[i + 1][1] in self.paired:
                both = self.joint[self.paired[query[i][1]], self.paired[query[i + 1][1]]]
                least = min(least, max(int(both), query[i][0], query[i + 1][0]) + bounds[-2])
            bounds.append(least)
        return bounds[:0:-1]

    def best(self, query: list[tuple[str, int]], k: int) -> list[tuple[int, int]]:
        """id and score of the block's k best documents for the terms and their weights."""
        known = [(w * int(self.tops[i]), t, w, i) for t, w in query if (i := self.where[t]) is not None]
        known.sort(key=lambda x: (-x[0], x[1]))
        rest, scores = self.rest(known), np.zeros(len(self.ids), np.int64)
        left, least = None, 0  # the documents still in question, and a score that k of them have reached
        for (_, _, weight, i), more in zip(known, rest[1:], strict=True):
            own = slice(self.ends[i] - self.sizes[i], self.ends[i])
            at, impacts = self.at[own], self.impacts[own]
            if left is None:
                scores[at] += weight * impacts.astype(np.int64)
            else:
                place = np.minimum(np.searchsorted(at, left), len(at) - 1)
                scores[left] += np.where(at[place] == left, weight * impacts[place].astype(np.int64), 0)
            reached = scores if left is None else scores[left]
            if k < len(reached) and more < rest[0] - more:
                least = max(least, int(np.partition(reached, -k)[-k]))
                if more < least:
                    keep = np.flatnonzero(reached + more >= least)
                    left = keep if left is None else left[keep]
        left = np.flatnonzero(scores) if left is None else left[scores[left] > 0]
        order = np.lexsort((self.ids[left], -scores[left]))[:k]
        return list(zip(self.ids[left[order]].tolist(), scores[left[order]].tolist(), strict=True))


def query_terms(texts: DataFrame, key: str, text: str) -> DataFrame:
    """A row for each term of each text; texts that share a key make up one query."""
    terms: Column = text_column(lambda t: ([x.decode() for x in set(terms_of(t))],), "terms array<string>", text)["terms"]
    return texts.select(key, F.explode(terms).alias("term"))


def ranking_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that score highest for the text of each benchmark item."""
    index = Index(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    items = query_terms(spark.read.parquet(f"{tables_dir}/benchmark.parquet"), "item_id", "text")
    return index.search(items, "item_id", 50)

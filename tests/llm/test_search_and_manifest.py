"""Ranked search, vector search and the Merkle manifest against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paygrid.llm import merkle_manifest as manifest
from paygrid.llm import ranked_search
from paygrid.llm.vector_search import scaled_vectors, top_products
from tests.llm.tables import documents, odd_texts, words

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


@pytest.mark.parametrize(("block", "slice_terms"), [(1 << 13, 1 << 18), (7, 9)])
def test_ranking(spark, block, slice_terms):
    chance = random.Random(8)
    texts = [*odd_texts(), *(words(chance, chance.randrange(1, 60), 30) for _ in range(60))]
    queries = [(1, words(chance, 25, 40)), (2, texts[4]), (3, None), (4, "nowhere"), (5, "W1 w2, w1"), (5, "w3"), (None, texts[-1])]
    index = ranked_search.Index(documents(spark, texts).repartition(2), block)
    asked = ranked_search.query_terms(spark.createDataFrame(queries, "item long, text string"), "item", "text")
    found = {(r["item"], r["rank"]): (r["doc_id"], r["score"]) for r in index.search(asked, "item", 10, slice_terms).collect()}
    counts = {i: c for i, t in enumerate(texts) if (c := Counter(terms(t)))}
    n, total, df = len(counts), sum(c.total() for c in counts.values()), Counter(t for c in counts.values() for t in c)
    expected = {}
    for item in {q for q, _ in queries}:
        scores = Counter()
        for term in {t for q, text in queries if q == item for t in terms(text)} & df.keys():
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
            for i, c in counts.items():
                if c[term]:
                    scores[i] += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 20 * (50 + 50 * c.total() * n // total)))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:10]
        expected |= {(item, rank): (i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert found == expected


def test_a_task_reads_one_block_at_a_time(spark):
    index = ranked_search.Index(documents(spark, [f"a b{i}" for i in range(12)]).coalesce(1), 2)
    files = [pq.ParquetFile(f.removeprefix("file:")).metadata for f in index.blocks.inputFiles()]
    assert [m.row_group(i).num_rows for m in files for i in range(m.num_row_groups)] == [1] * 6


def test_search_of_nothing(spark):
    asked = spark.createDataFrame([(1, "a")], "item long, term string")
    assert ranked_search.Index(documents(spark, [None, ""])).search(asked, "item", 5).count() == 0


@pytest.mark.parametrize("sizes", [{}, {"pivots": 3, "query_rows": 4, "data_rows": 50}])
def test_vectors_with_the_largest_products(spark, sizes):
    noise = np.random.default_rng(1)
    centres = noise.normal(size=(4, 8)) * 9
    vectors = [(centres[i % 4] + noise.normal(size=8) * (i % 5 == 0)).tolist() for i in range(300)]  # most are copies of a centre
    odd = [None, [], [1.0, None], [math.nan] * 8, [math.inf] * 8, [0.0] * 8, [2.0], [1e30] * 8]
    rows = [*enumerate([*vectors, *odd]), (0, vectors[0]), (None, vectors[3])]
    made = scaled_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v", 64)
    found = {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in top_products(made, "id % 20 = 0", 7, **sizes).collect()}
    whole = {i: np.floor(64 * np.pad(np.array(v, float), (0, 8 - len(v)))).astype(np.int64) for i, v in rows[:-2] if v is not None and None not in v and np.all(np.abs(np.array(v, float)) < 1e6)}
    expected = {}
    for q in (i for i in whole if i % 20 == 0):
        others = [*((i, x) for i, x in whole.items() if i != q), (None, whole[3])]
        best = sorted((-int(whole[q] @ x), i is None, i or 0) for i, x in others)[:7]
        expected |= {(q, rank): (None if none else i, -s) for rank, (s, none, i) in enumerate(best, 1)}
    assert found == expected
    assert top_products(made.limit(0), "id % 20 = 0", 7).count() == 0


def hashed(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root, and for every leaf its neighbours level by level."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([hashed(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    near = lambda level, i: [(level[j], j - i) for j in range(i // 8 * 8, min(i // 8 * 8 + 8, len(level))) if j != i]
    return levels[-1][0], [[near(level, i // 8**h) for h, level in enumerate(levels[:-1])] for i in range(len(leaves))]


@pytest.mark.parametrize("levels", [4, 1])
def test_manifest(spark, levels):
    sizes = {None: 1, "": 9, "de": 70, "é": 8}
    rows = [(i, lang, hashed(str(i), str(lang))) for lang, n in sizes.items() for i in range(n)]
    proven = manifest.with_proofs(spark.createDataFrame(rows, "id long, lang string, leaf string"), "leaf", "lang", "id", levels)
    proven = proven.select("row.*", "subroot", "root", manifest.proof_digest(F.col("steps")).alias("proof"), manifest.folded(F.col("row.leaf"), F.col("steps")).alias("folded"))
    found = {(r["id"], r["lang"]): r for r in proven.collect()}
    trees = {lang: tree([leaf for _, x, leaf in rows if x == lang]) for lang in sizes}
    root, above = tree([subroot for subroot, _ in trees.values()])
    assert len(found) == len(rows)
    for i, lang, _ in rows:
        steps = trees[lang][1][i] + above[list(sizes).index(lang)]
        r = found[i, lang]
        assert (r["subroot"], r["root"], r["folded"], r["proof"]) == (trees[lang][0], root, root, hashed(*(d for level in steps for d, _ in level)))


def test_row_digests_and_an_empty_manifest(spark):
    row = spark.createDataFrame([(12, None, "é")], "a int, b string, c string").select(manifest.row_digest([F.col(c) for c in "abc"]).alias("d")).first()
    assert row["d"] == hashed("2:12-2:é")
    assert manifest.with_proofs(spark.createDataFrame([], "id long, lang string, leaf string"), "leaf", "lang", "id").count() == 0

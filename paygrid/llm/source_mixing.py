"""Mixing sources to target weights by iterative proportional fitting.

Tokens are summed by source, language and topic. The sums are raked until they
meet the target share of every source, of every language and of every topic,
and each document is sampled with the probability that its cell then has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.llm.text import hash_words, split_words, stored, text_column

TOPICS = 8
FEATURES = 256
MARGINS = ("source", "lang", "topic")
CELLS_AT_ONCE = 1 << 20
POWER = 0.5
KEEP = 0.5
UNIT = 1 << 24  # profiles are summed as whole multiples of 1 / UNIT, so that sums don't depend on the order of rows


def word_counts(text: bytes | None) -> tuple[int, bytes]:
    """Number of words, and how many of them fall on each hashed feature."""
    words = split_words(text)
    return len(words), np.bincount((hash_words(words) % np.uint64(FEATURES)).astype(np.int64), minlength=FEATURES).astype("<u4").tobytes()


def _profiles(counts: list[bytes]) -> np.ndarray:
    """How the words of texts spread over the features, scaled to length 1."""
    return _scaled(np.sqrt(np.frombuffer(b"".join(counts), "<u4").reshape(-1, FEATURES)))


def _scaled(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


class TopicModel:
    """Clusters of word profiles. A language's mean profile is taken off first, else topics would only repeat languages."""

    def __init__(self, means: dict[str, np.ndarray], centres: np.ndarray):
        self.means, self.centres = means, centres

    def rest(self, languages: list[str], counts: list[bytes]) -> np.ndarray:
        return _scaled(_profiles(counts) - np.stack([self.means.get(x, np.zeros(FEATURES)) for x in languages]))

    def nearest(self, rest: np.ndarray) -> np.ndarray:
        return np.argmin((self.centres**2).sum(axis=1) - 2 * rest @ self.centres.T, axis=1)

    def topic(self, language: bytes | None, counts: bytes) -> str:
        return str(self.nearest(self.rest([(language or b"").decode()], [counts]))[0])


def _means(texts: DataFrame, split: Callable[[list[str], list[bytes]], tuple[np.ndarray, np.ndarray]]) -> dict[str, np.ndarray]:
    """Mean by name of the names and rows that ``split`` makes of the languages and counts of all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows:
                names, rows = split(*(c.to_pylist() for c in batch.columns))
                whole = np.rint(np.column_stack((np.ones(len(rows)), rows)) * UNIT).astype(np.int64)
                for name in np.unique(names).tolist():
                    sums[name] = sums.get(name, 0) + whole[names == name].sum(axis=0)
        for name, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(total)), pa.array(np.arange(len(total))), pa.array(total)], names=["name", "at", "total"])

    found: dict[str, np.ndarray] = {}
    for r in texts.select("lang", "counts").mapInArrow(run, "name string, at long, total long").groupBy("name", "at").agg(F.sum("total").alias("total")).collect():
        found.setdefault(r["name"], np.zeros(FEATURES + 1))[r["at"]] = r["total"]
    return {k: v[1:] / v[0] for k, v in found.items()}


def learn_topics(documents: DataFrame, topics: int = TOPICS, passes: int = 20) -> TopicModel:
    """Topics of all documents with words; the first centres are documents chosen by a hash."""
    texts = stored(documents.select(F.coalesce("lang", F.lit("")).alias("lang"), text_column(word_counts, "n long, counts binary", "text").alias("w"))
                   .filter("w.n > 0").select("lang", "w.counts"), "word-counts")
    model = TopicModel(_means(texts, lambda languages, counts: (np.array(languages), _profiles(counts))), np.zeros((1, FEATURES)))
    key = F.xxhash64("lang", "counts")
    chosen = [r["key"] for r in texts.groupBy(F.pmod(key, F.lit(topics)).alias("part")).agg(F.min(key).alias("key")).collect()]
    first = sorted(map(tuple, texts.filter(key.isin(chosen)).select("lang", "counts").distinct().collect())) if chosen else []
    if not first:
        return model
    model.centres = model.rest([x for x, _ in first], [bytes(c) for _, c in first])

    def nearest(languages: list[str], counts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        rest = model.rest(languages, counts)
        return model.nearest(rest).astype(str), rest

    for _ in range(passes):
        found = _means(texts, nearest)
        centres = np.stack([found.get(str(k), c) for k, c in enumerate(model.centres)])
        if np.array_equal(centres, model.centres):
            break
        model.centres = centres
    return model


def rake(tokens: np.ndarray, margins: list[np.ndarray], targets: list[np.ndarray], passes: int = 200, close: float = 1e-9) -> np.ndarray:
    """Weights of cells, in proportion to ``tokens`` within each margin, whose sums by every margin meet its target shares.

    ``margins`` has, for each target, every cell's position in it. Where no
    weights can meet all the targets, the last margin is met.
    """
    weights = tokens / max(tokens.sum(), 1)
    for _ in range(passes):
        worst = 0.0
        for at, target in zip(margins, targets, strict=True):
            now = np.bincount(at, weights, len(target))
            worst = max(worst, np.abs(now - target).max(initial=0))
            weights = weights * np.divide(target, now, out=np.zeros(len(target)), where=now > 0)[at]
        if worst < close:
            break
    return weights


def probabilities(tokens: np.ndarray, weights: np.ndarray, keep: float) -> np.ndarray:
    """Sampling probabilities in proportion to weight per token that keep this share of all tokens.

    A cell that has fewer tokens than its weight asks for gives them all.
    """
    wanted = np.divide(weights, tokens, out=np.zeros(len(tokens)), where=tokens > 0)
    low, high = 0.0, 1 / wanted[wanted > 0].min(initial=1)
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if (np.minimum(1, middle * wanted) * tokens).sum() < keep * tokens.sum() else (low, middle)
    return np.minimum(1, high * wanted)


def flattened(tokens: dict[str, int], power: float = POWER) -> dict[str, float]:
    """Target shares in proportion to a power of the tokens: below 1, small values gain and large ones lose."""
    scaled = {k: v**power for k, v in tokens.items() if v > 0}
    return {k: v / sum(scaled.values()) for k, v in scaled.items()}


def fit_at_once(cells: DataFrame, targets: dict[str, dict[str, float]], keep: float) -> DataFrame:
    """``cells`` (the margins and ``tokens``) with the ``probability`` of their documents, fitted in memory."""
    table = cells.orderBy(*MARGINS).toArrow()
    tokens, places, goals = table["tokens"].to_numpy().astype(float), [], []
    for margin in MARGINS:
        values, at = np.unique(np.array(table[margin].to_pylist(), object).astype(str), return_inverse=True)
        sums = dict(zip(values.tolist(), np.bincount(at, tokens, len(values)).tolist(), strict=True))
        wanted = targets.get(margin) or flattened(sums)
        goal = np.array([wanted.get(v, 0.0) if n else 0.0 for v, n in sums.items()])
        places.append(at)
        goals.append(goal / max(goal.sum(), 1e-300))
    chance = probabilities(tokens, rake(tokens, places, goals), keep)
    return cells.sparkSession.createDataFrame(table.append_column("probability", pa.array(chance, pa.float64())))


def fit_by_joins(cells: DataFrame, targets: dict[str, dict[str, float]], keep: float, passes: int = 200, close: float = 1e-9) -> DataFrame:
    """The same as ``fit_at_once`` for any number of cells: these stay a table, and each pass joins the margins' sums to it."""
    spark, total = cells.sparkSession, cells.agg(F.sum("tokens")).first()[0] or 1
    goals = {}
    for margin in MARGINS:
        sums = cells.groupBy(margin).agg(F.sum("tokens").alias("n")).where("n > 0")
        wanted = F.pow("n", F.lit(POWER))
        if given := targets.get(margin):
            sums, wanted = sums.join(spark.createDataFrame(list(given.items()), f"{margin} string, given double"), margin), F.col("given")
        shares = stored(sums.select(margin, wanted.alias("goal")), "shares")
        whole = shares.agg(F.sum("goal")).first()[0] or 1.0
        goals[margin] = shares.withColumn("goal", F.col("goal") / whole)
    fitted = cells.withColumn("weight", F.col("tokens") / F.lit(float(total)))
    for _ in range(passes):
        fitted = fitted.withColumn("gap", F.lit(0.0))
        for margin in MARGINS:
            now = fitted.groupBy(margin).agg(F.sum("weight").alias("now")).join(goals[margin], margin, "left").fillna(0.0, ["goal"])
            scaled = F.when(F.col("now") > 0, F.col("weight") * F.col("goal") / F.col("now")).otherwise(0.0)
            fitted = fitted.join(now, margin).withColumns({"weight": scaled, "gap": F.greatest("gap", F.abs(F.col("now") - F.col("goal")))}).drop("now", "goal")
        fitted = stored(fitted, "fitted")
        if (fitted.agg(F.max("gap")).first()[0] or 0.0) < close:
            break
    fitted = fitted.withColumn("wanted", F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0))
    low, high = 0.0, 1 / (fitted.where("wanted > 0").agg(F.min("wanted")).first()[0] or 1.0)
    for _ in range(16):  # as in probabilities(), with 15 middles at once
        middles = np.linspace(low, high, 17)[1:-1].tolist()
        kept = fitted.agg(*[F.sum(F.least(F.lit(1.0), F.lit(m) * F.col("wanted")) * F.col("tokens")) for m in middles]).first()
        short = sum((n or 0.0) < keep * total for n in kept)
        low, high = ([low, *middles][short], [*middles, high][short])
    return fitted.select(*MARGINS, "tokens", F.least(F.lit(1.0), F.lit(high) * F.col("wanted")).alias("probability"))


def mix(documents: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep: float = KEEP,
        topics: TopicModel | None = None, at_once: int = CELLS_AT_ONCE) -> DataFrame:
    """``documents`` as column ``document``, with ``mixed``: source, lang, topic, n_tokens, probability and sampled.

    ``targets`` gives shares by margin (source, lang, topic) and value; a
    margin without targets gets the flattened shares of what is there. A null
    counts under the empty name. Up to ``at_once`` combinations of values are
    fitted in memory, more as a table, with the same result. Tokens are words.
    Whether a document is sampled depends on its id and text alone, so repeated
    rows stay or go together; one without words is never sampled.
    """
    model = topics or learn_topics(documents)

    def place(text: bytes | None, lang: bytes | None) -> tuple[int, str]:
        n, counts = word_counts(text)
        return n, model.topic(lang, counts) if n else ""

    placed = documents.select(F.struct("*").alias("document"), text_column(place, "n_tokens long, topic string", "text", "lang").alias("m"))
    placed = stored(placed, "placed").select(
        "document", F.coalesce("document.source", F.lit("")).alias("source"), F.coalesce("document.lang", F.lit("")).alias("lang"), "m.topic", "m.n_tokens")
    cells = stored(placed.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")), "cells")
    fit = fit_at_once if cells.limit(at_once + 1).count() <= at_once else fit_by_joins
    chances = stored(fit(cells, targets or {}, keep).select(*[F.col(m).alias(f"cell_{m}") for m in MARGINS], "probability"), "chances")
    joined = placed.join(chances, reduce(lambda a, b: a & b, [F.col(m) == F.col(f"cell_{m}") for m in MARGINS]))
    drawn = (F.xxhash64("document.doc_id", "document.text", F.lit("mix")) / F.lit(2.0**64)) + 0.5
    return joined.select("document", F.struct(*MARGINS, "n_tokens", "probability", (drawn < F.col("probability")).alias("sampled")).alias("mixed"))


def sample_mixture(documents: DataFrame) -> DataFrame:
    """The sampled documents, with their own columns."""
    return mix(documents).filter("mixed.sampled").select("document.*")


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell, sampling probability and outcome of every document."""
    return mix(spark.read.parquet(f"{tables_dir}/documents.parquet")).select("document.doc_id", "mixed.*")

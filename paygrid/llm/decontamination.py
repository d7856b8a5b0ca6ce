"""Benchmark decontamination: find and remove training documents that quote benchmark items.

The benchmark's n-grams are broadcast as a lookup table; every document's word
windows are looked up in it and each hit is verified word by word. Benchmarks
too large for one table are split into slices of bounded size. Documents pass
through one lookup after another, each a job of its own, so that a worker holds
one slice at a time.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.llm.text import covered, stored, text_column, window_hashes

WINDOW = 13
SLICE_BYTES = 32 << 20

#: Lower-cases A-Z; ASCII characters other than letters and digits separate words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


class BenchmarkIndex:
    """The windows of benchmark items in arrays: about thirty bytes for each of their words, and a vocabulary.

    ``words`` holds all items in a row. For each window length, distinct windows
    are sorted by hash and know the places in ``words`` where they occur.
    """

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        number = lambda word: self.vocabulary.setdefault(word, len(self.vocabulary) + 1)
        parts = [np.fromiter(map(number, text.translate(FOLD).split()), np.uint32) for _, text in items]
        sizes = np.array([len(x) for x in parts], np.int64)
        self.words = np.concatenate([np.empty(0, np.uint32), *parts])
        self.ends = np.cumsum(sizes)
        left = np.repeat(self.ends, sizes) - np.arange(len(self.words))
        length = np.repeat(np.minimum(sizes, window), sizes)
        self.windows = {n: self._sorted(np.flatnonzero((length == n) & (left >= n)), n) for n in np.unique(length).tolist()}

    def _sorted(self, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the distinct windows, where each one's places begin (and the last one's end), and the places."""
        hashes = window_hashes(self.words.astype(np.uint64), length)[places]
        order = np.argsort(hashes)
        places, hashes = places[order], hashes[order]
        repeated = (hashes[1:] == hashes[:-1]) & self._equal(self.words, places[1:], places[:-1], length)
        first = np.flatnonzero(np.append(True, ~repeated))
        return hashes[first], np.append(first, len(places)), places

    def _equal(self, ids: np.ndarray, at: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
        """Whether the windows of ``ids`` that start ``at`` hold the same words as those at ``places``."""
        same = np.ones(len(at), bool)
        for k in range(length):
            same &= ids[at + k] == self.words[places + k]
        return same

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an occurrence of a window, and the items whose windows occur."""
        n, found = len(words), set()
        hit = np.zeros(n, bool)
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint64, n)
        unknown = np.concatenate(([0], np.cumsum(ids == 0)))
        for length, (hashes, begins, places) in self.windows.items():
            if n < length:
                continue
            at = np.flatnonzero(unknown[length:] == unknown[:-length])
            if not len(at):
                continue
            own = window_hashes(ids, length)[at]
            nearest = np.searchsorted(hashes, own)
            while len(at):
                alike = np.flatnonzero(hashes[np.minimum(nearest, len(hashes) - 1)] == own)
                alike = alike[nearest[alike] < len(hashes)]
                at, own, nearest = at[alike], own[alike], nearest[alike]
                same = self._equal(ids, at, places[begins[nearest]], length)
                if same.any():
                    hit |= covered(at[same], length, n)
                    found.update(self._items(np.unique(nearest[same]), begins, places))
                nearest = nearest + 1  # other windows may have the same hash
        return hit, found

    def _items(self, windows: np.ndarray, begins: np.ndarray, places: np.ndarray) -> set[str]:
        """The items that hold any of these distinct windows."""
        counts = begins[windows + 1] - begins[windows]
        every = np.arange(counts.sum()) + np.repeat(begins[windows] - np.cumsum(counts) + counts, counts)
        return {self.names[i] for i in np.unique(np.searchsorted(self.ends, places[every], side="right")).tolist()}


def contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW,
                  slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``documents`` as column ``document`` (a struct of all its columns), with what they share with ``benchmark``.

    ``found`` holds n_words, ``spans`` (start and end, in words, of every run
    covered by benchmark windows) and the sorted ``items``. A benchmark item
    shorter than the window counts as one window; null and empty texts on
    either side hold no words and match nothing; items with a null id are
    reported under the empty id.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.encode("text", "utf-8").alias("text")).filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(1, math.ceil(size / slice_bytes))
    if slices > 1:
        items = items.distinct().withColumn("slice", F.pmod(F.xxhash64("item", "text"), F.lit(slices)))
    frame = documents.select(F.struct("*").alias("document"), F.lit(None).cast("struct<n_words:bigint,spans:array<struct<start:int,end:int>>,items:array<string>>").alias("found"))
    for i in range(slices):
        part = items.filter(F.col("slice") == i) if slices > 1 else items
        rows = [(item, bytes(content)) for item, content in part.select("item", "text").collect()]
        before = stored(frame, "contamination") if i else frame
        frame = before.select("document", _lookup(documents.sparkSession, rows, window, text).alias("found"))
    return frame


def _lookup(spark: SparkSession, items: list[tuple[str, bytes]], window: int, text: str) -> Column:
    shared = spark.sparkContext.broadcast(items)
    index: list[BenchmarkIndex] = []  # built once in each Python worker

    def find(content: bytes | None, before: dict | None) -> tuple:
        if not index:
            index.append(BenchmarkIndex(shared.value, window))
        words = content.translate(FOLD).split() if content else []
        hit, names = index[0].find(words)
        for span in before["spans"] if before else ():
            hit[span["start"] : span["end"]] = True
        edges = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0])))).tolist()
        spans = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]
        return len(words), spans, sorted(names.union(before["items"] if before else ()))

    return text_column(find, "n_words long, spans array<struct<start:int,end:int>>, items array<string>", F.col("document")[text], F.col("found"))


def n_hit() -> Column:
    return F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])


def contaminated() -> Column:
    """At least one word in twenty is covered by benchmark windows."""
    return (n_hit() > 0) & (20 * n_hit() >= F.col("found.n_words"))


def decontaminate(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    return contamination(documents, benchmark).filter(~contaminated()).select("document.*")


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document the benchmark covers, and by which items."""
    found = contamination(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"),
                          spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "document.doc_id", "found.n_words", n_hit().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"))

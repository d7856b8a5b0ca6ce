"""Substring deduplication by relative Lempel-Ziv parsing.

Documents are factored against blocks of earlier documents. Blocks are cut by
content: neighbouring windows of words belong to one block while the same short
run of words has the smallest hash among them (their anchor). A passage is
therefore cut alike wherever it stands, except at its two ends.

Parsing takes the longest factor it can: a block that an earlier document holds
whole is copied as it is. Factors end where blocks differ though they have the
same anchor. There, and only there, single windows are compared, so a copied
passage is found to its last word.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paygrid.llm.text import covered, flat_rows, given_id, hash_words, known_id, split_words, stored, text_column, window_hashes

WINDOW = 13
ANCHOR_WORDS = 4


def blocks(text: bytes | None, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """The blocks of a text: anchor, hash of the content, first window and number of windows."""
    hashes = hash_words(split_words(text))
    whole = window_hashes(hashes, window)
    if not len(whole):
        return tuple(np.empty(0, k) for k in (np.int64, np.int64, np.int32, np.int32))
    anchors = np.lib.stride_tricks.sliding_window_view(window_hashes(hashes, ANCHOR_WORDS), window - ANCHOR_WORDS + 1).min(axis=1)
    starts = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    content = np.add.reduceat(whole, starts) ^ (whole[starts] >> np.uint64(1))
    return anchors[starts].view(np.int64), content.view(np.int64), starts.astype(np.int32), np.diff(starts, append=len(whole)).astype(np.int32)


def single_windows(text: bytes | None, parts: list[dict], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Hash and position of the windows in some parts (``at``, ``n``) of a text."""
    whole = window_hashes(hash_words(split_words(text)), window)
    chosen = np.flatnonzero(covered(*_runs(parts, len(whole)), len(whole)))
    return whole[chosen].view(np.int64), chosen.astype(np.int32)


def without_parts(text: bytes | None, parts: list[dict] | None, window: int = WINDOW) -> tuple[int, int, str | None]:
    """Number of words, number of those covered by the windows in ``parts``, and the other words joined by spaces."""
    words = split_words(text)
    if not parts:
        return len(words), 0, b" ".join(words).decode()
    starts, sizes = _runs(parts, max(0, len(words) - window + 1))
    gone = covered(starts, sizes + window - 1, len(words))
    return len(words), int(gone.sum()), b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g]).decode()


def _runs(parts: list[dict], n: int) -> tuple[np.ndarray, np.ndarray]:
    starts = np.minimum(np.array([p["at"] for p in parts], np.int64), n)
    return starts, np.minimum(np.array([p["n"] for p in parts], np.int64), n - starts)


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id`` and ``left``: n_words, n_removed, and the text without the words that smaller doc_ids have in the same windows.

    All documents are judged as they came in. Texts shorter than the window,
    null ones among them, keep all their words. Documents without an id come
    after all others. Rows with the same id, or none, are ordered by a hash of
    their texts; exact repeats of a row remove nothing from each other.
    """
    texts = documents.select(F.xxhash64("doc_id", "text").alias("row"), known_id(), "text")
    place, first = F.struct("id", "row"), F.col("first")
    parsed = flat_rows(texts, lambda i, t: _with_id(i, blocks(t, window)), "id long, anchor long, content long, at int, n int")
    same_anchor = Window.partitionBy("anchor").orderBy("content").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    factors = (parsed.withColumn("contested", F.first("content").over(same_anchor) != F.last("content").over(same_anchor))
               .withColumn("first", F.min(place).over(Window.partitionBy("anchor", "content")))
               .filter(F.col("contested") | (first < place)))
    listed = stored(factors.groupBy("row", "id").agg(_parts(first < place).alias("copied"), _parts(first == place).alias("open")), "factors")

    ends = stored(flat_rows(texts.join(listed.filter(F.size("open") > 0), ["row", "id"]).select("row", "id", "text", "open"),
                            lambda i, t, parts: _with_id(i, single_windows(t, parts, window)), "id long, hash long, at int"), "factor-ends")
    firsts = stored(ends.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first < last").select("hash", "first"), "first-windows")
    found = (ends.join(firsts, "hash").filter(first < place)
             .groupBy("row", "id").agg(F.collect_list(F.struct("at", F.lit(1).alias("n"))).alias("single")))

    parts = F.concat(F.coalesce("copied", F.array()), F.coalesce("single", F.array()))
    return (texts.join(listed.select("row", "id", "copied"), ["row", "id"], "left").join(found, ["row", "id"], "left")
            .select(given_id(),
                    text_column(lambda t, p: without_parts(t, p, window), "n_words long, n_removed long, text string", "text", parts).alias("left")))


def _with_id(number: int, made: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    return np.full(len(made[0]), number), *made


def _parts(condition: Column) -> Column:
    return F.collect_list(F.when(condition, F.struct("at", "n")))


def repeats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat earlier documents, and a digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "left.n_words", "left.n_removed", F.sha2(F.col("left.text").cast("binary"), 256).alias("kept_sha256"))

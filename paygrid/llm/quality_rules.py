"""Quality rules: text statistics per document, and lines that one host repeats across documents.

Lines are normalised and hashed, and the distinct documents holding each line
are counted per host. Lines above the limit are boilerplate; a document that
has little left without them is rejected. Documents with the same lines in the
same order count once, so a line that is frequent only because a whole document
was copied is no boilerplate. Copies are the business of deduplication.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.llm.text import covered, hash_words, split_words, stored, text_column, window_hashes

MAX_DOCUMENTS = 100
MIN_WORDS = 10
MIN_WORDS_LEFT = 0.3
MAX_REPEATED_PERCENT = 20

SYMBOLS = b"#*$%&|<>"
NOT_CHARACTERS = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))  # white space, and the later bytes of a character

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content long, lines array<struct<line:bigint,words:int>>"


def line_hash(line: bytes) -> int:
    """Signed hash of a line's words, whatever their ASCII case and spacing."""
    return xxhash.xxh3_64_intdigest(b" ".join(line.lower().split())) - (1 << 63)


def statistics(text: bytes | None) -> tuple:
    """Counts over one text, a hash of all its lines, and its distinct lines with their words."""
    words = split_words(text)
    if not words:
        return 0, 0, len(text or b"") - len((text or b"").translate(None, SYMBOLS)), 0, 0, 0, []
    windows = window_hashes(hash_words(words), 5)
    _, group, size = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(size[group] > 1)
    seen, repeats, held, content = set(), 0, {}, []
    for line in text.split(b"\n"):
        if n := len(line.split()):
            repeats += line in seen
            seen.add(line)
            key = line_hash(line)
            held[key] = held.get(key, 0) + n
            content.append(key)
    return (len(words), len(text.translate(None, NOT_CHARACTERS)), len(text) - len(text.translate(None, SYMBOLS)), repeats,
            int(covered(repeated, 5, len(words)).sum()) if len(repeated) else 0,
            xxhash.xxh3_64_intdigest(np.array(content, np.int64).tobytes()) - (1 << 63), [{"line": k, "words": n} for k, n in held.items()])


def quality(documents: DataFrame, max_documents: int = MAX_DOCUMENTS, min_words_left: float = MIN_WORDS_LEFT) -> DataFrame:
    """One row per document: doc_id, hashes of its text and host, its statistics, ``boilerplate`` (hashes of its lines above the limit) and ``kept``.

    A null text has no words and fails. Documents without a source share one
    host.
    """
    facts = stored(documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.xxhash64("source").alias("host"), text_column(statistics, STATISTICS, "text").alias("s"))
                   .select(F.monotonically_increasing_id().alias("row"), "doc_id", "text_hash", "host", "s.*"), "quality")
    lines = facts.select("row", "host", "content", F.inline("lines"))
    frequent = lines.groupBy("host", "line").agg(F.count_distinct("content").alias("documents")).filter(F.col("documents") > max_documents)
    found = (lines.join(frequent, ["host", "line"], "left_semi").groupBy("row")
             .agg(F.sum("words").alias("boilerplate_words"), F.collect_set("line").alias("boilerplate")))
    left = F.col("n_words") - F.coalesce("boilerplate_words", F.lit(0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (facts.drop("content", "lines").join(found, "row", "left").drop("row")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (left >= MIN_WORDS) & (left >= min_words_left * F.col("n_words"))))


def apply_quality_rules(documents: DataFrame) -> DataFrame:
    """The documents that pass, without their boilerplate lines; ``n_chars`` follows the text.

    Every row is judged by its own text and source, also where rows share a
    doc_id or have none; copies of a row share its verdict.
    """
    own = ("doc_id", "text_hash", "host")
    verdict = (quality(documents).filter("kept").groupBy(*own).agg(F.any_value("boilerplate").alias("boilerplate"))
               .select(F.struct(*own, "boilerplate").alias("verdict")))
    kept = documents.select(F.struct("*").alias("document")).join(
        verdict, F.col("document.doc_id").eqNullSafe(F.col("verdict.doc_id")) & (F.xxhash64("document.text") == F.col("verdict.text_hash"))
        & (F.xxhash64("document.source") == F.col("verdict.host")))
    cleaned = kept.select("document", text_column(without_lines, "text string", F.col("document.text"), F.col("verdict.boilerplate")).alias("cleaned"))
    changed = {"text": F.col("cleaned.text"), "n_chars": F.length("cleaned.text").cast("long")}
    return cleaned.select(*[changed[c].alias(c) if c in changed else F.col("document")[c].alias(c) for c in documents.columns])


def without_lines(text: bytes | None, removed: list[int]) -> tuple[str | None]:
    if not removed or text is None:
        return (None if text is None else text.decode(),)
    gone = set(removed)
    return (b"\n".join(x for x in text.split(b"\n") if line_hash(x) not in gone).decode(),)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return quality(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.coalesce("boilerplate_words", F.lit(0)).alias("boilerplate_words"))

"""SimHash near-duplicates: documents whose fingerprints differ in a few bits.

Fingerprints are cut into blocks. Two that differ in at most d bits agree in all
but d blocks, so every choice of the other blocks is a join key, and pairs that
meet on a key are compared bit by bit. Documents with equal fingerprints are one
member of the comparison.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.llm.components import components
from paygrid.llm.text import stored, text_column

SHINGLE_WORDS = 3
MAX_BITS = 3
BLOCKS = 5
SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The bits set in over half of the hashes of a text's shingles, as a signed integer; 0 without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def block_keys(blocks: int, max_bits: int) -> list[int]:
    """Masks of the blocks that some pair within max_bits may have in common, as signed integers."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:], strict=False)]
    return [int(np.uint64(sum(chosen)).astype(np.int64)) for chosen in combinations(masks, blocks - max_bits)]


def near_fingerprints(members: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links (a, b) between members (id, fingerprint) whose distinct fingerprints differ in at most max_bits bits."""
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                               for i, m in enumerate(block_keys(blocks, max_bits))])).alias("key")
    left = members.select(F.col("id").alias("a"), F.col("fingerprint").alias("x"), keys).select("a", "x", "key.*")
    right = left.select(F.col("a").alias("b"), F.col("x").alias("y"), "choice", "bits")
    return (left.join(right, ["choice", "bits"]).filter((F.col("x") < F.col("y")) & (F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= max_bits))
            .select("a", "b"))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint and component_id, the smallest doc_id it is linked to, directly or not.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Documents without an id are linked too; a component of only such documents
    has no component_id.
    """
    marked, classes = _classes(documents, shingle_words, max_bits)
    return marked.join(classes.drop("first").join(_first_rows(classes), "component"), "fingerprint").select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def _classes(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> tuple[DataFrame, DataFrame]:
    """The documents' fingerprints; and for each fingerprint its component and its first row, by doc_id and then by a hash of the text."""
    marked = stored(documents.select("doc_id", F.xxhash64("text").alias("content"), text_column(lambda t: (fingerprint(t, shingle_words),), "fingerprint long", "text").alias("f"))
                    .select(F.col("doc_id").cast("long"), "content", "f.fingerprint"), "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content")
    members = stored(marked.groupBy("fingerprint").agg(F.min(row).alias("first")), "members")
    found = components(near_fingerprints(members.select(F.col("fingerprint").alias("id"), "fingerprint"), max_bits))
    return marked, (members.join(found, F.col("fingerprint") == F.col("id"), "left")
                    .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))


def _first_rows(classes: DataFrame) -> DataFrame:
    return classes.groupBy("component").agg(F.min("first").alias("first"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each component: the one with the smallest id, or any if none has an id.

    Rows that share an id, or have none, are told apart by their texts.
    """
    first = _first_rows(_classes(documents)[1]).select("first.doc_id", "first.content")
    rows = documents.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    return (rows.join(first, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("content")), "left_semi")
            .dropDuplicates(["id", "hash"]).select("document.*"))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and component of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

"""Language identification by compression.

Each language has a zstandard dictionary of raw sample text. A text is encoded
with every dictionary in turn, piece by piece, and belongs to the language
whose dictionary makes it smallest. Where the runner-up is almost as small,
the answer is marked as not accepted.
"""

from __future__ import annotations

import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.llm.text import text_column

SAMPLES = 128
SAMPLE_CHARS = 800
PIECE_BYTES = 2048
LEVEL = 5
MIN_MARGIN = 0.02
UNDETERMINED = "und"

#: ASCII digits, punctuation and control characters tell no language apart.
LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def learn_languages(documents: DataFrame, samples: int = SAMPLES, sample_chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Lower-case sample text of every language in ``lang``: at most ``samples`` documents each, at most ``sample_chars`` characters of each.

    The sample is one document for each of ``samples`` hash ranges of doc_id,
    so it is spread over the table and the same on every run. Rows without a
    language, text or id teach nothing.
    """
    known = (documents.select("lang", "text", F.xxhash64("doc_id").alias("order")).filter("lang is not null and text is not null")
             .withColumn("slot", F.pmod("order", F.lit(samples))))
    chosen = known.groupBy("lang", "slot").agg(F.min("order").alias("order"))
    rows = (known.join(F.broadcast(chosen), ["lang", "slot", "order"])  # at most `samples` rows a language
            .groupBy("lang", "slot").agg(F.min(F.substring("text", 1, sample_chars)).alias("text")).orderBy("lang", "slot").collect())
    texts: dict[str, list[str]] = {}
    for row in rows:
        texts.setdefault(row["lang"], []).append(row["text"])
    return {lang: " ".join(found).lower().encode().translate(LETTERS) for lang, found in texts.items()}


class CompressionClassifier:
    """Chooses the language whose dictionary encodes a text in the fewest bytes."""

    def __init__(self, samples: dict[str, bytes]):
        self.encoders = {}
        for lang, content in sorted(samples.items()):
            if len(content) >= 8:  # the least that zstandard takes
                words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                words.precompute_compress(level=LEVEL)
                self.encoders[lang] = zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_checksum=False, write_dict_id=False)

    def sizes(self, pieces: list[bytes]) -> list[tuple[int, str]]:
        """Encoded bytes and language, the smallest first."""
        return sorted((sum(len(e.compress(p)) for p in pieces), lang) for lang, e in self.encoders.items())

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The nearest language and by what share it beats the next.

        Pieces are short, so that a long text cannot serve as its own
        dictionary. Where the two smallest are equal, as in texts of a few
        words, the words are encoded one by one; then the first name wins.
        """
        lowered = text.decode().lower() if text else ""
        if not self.encoders or not any(map(str.isalpha, lowered)):
            return UNDETERMINED, 0.0
        content = lowered.encode().translate(LETTERS)
        ranked = self.sizes([content[i : i + PIECE_BYTES] for i in range(0, len(content), PIECE_BYTES)])
        if len(ranked) > 1 and ranked[0][0] == ranked[1][0]:
            ranked = self.sizes([b" %s " % w for w in content.split()])
        return ranked[0][1], 1 - ranked[0][0] / ranked[1][0] if len(ranked) > 1 and ranked[1][0] else 1.0


def identify_language(documents: DataFrame, samples: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """``documents`` as column ``document``, with ``language``: nearest, score and accepted.

    Texts that are null or hold no letter are undetermined and never accepted.
    """
    shared = documents.sparkSession.sparkContext.broadcast(samples)
    made: list[CompressionClassifier] = []  # built once in each Python worker

    def predict(text: bytes | None) -> tuple[str, float, bool]:
        if not made:
            made.append(CompressionClassifier(shared.value))
        lang, score = made[0].predict(text)
        return lang, score, lang != UNDETERMINED and score >= min_margin

    return documents.select(F.struct("*").alias("document"), text_column(predict, "nearest string, score double, accepted boolean", "text").alias("language"))


def held_out() -> Column:
    """A fixed quarter of the documents, kept away from learning to measure accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that aren't held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    found = identify_language(documents.select("doc_id", "text"), learn_languages(documents.filter(~held_out())))
    return found.select("document.doc_id", "language.*").select(
        "doc_id", held_out().alias("held_out"), F.col("nearest").alias("lang_pred"), "score", "accepted")

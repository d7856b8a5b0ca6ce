"""Token ids as compressed bit or byte planes, with an index of chunks.

A chunk holds the ids of some whole documents, one after the other. They are
cut into blocks of a fixed number of ids; each block is transposed, so that the
first bits (or bytes) of all its ids lie together, then the second ones, and so
on, and each such plane is compressed with zstandard. High planes of small ids
are all zero and take almost no room.

The store is a Parquet table with one row per chunk: shard, position in the
shard, the documents with their lengths, and the planes. Readers that need only
the index leave the planes column out. Any chunk can be decoded by itself.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, pre_tokenizers

from paygrid.session import run_dir

END_ID = 2
BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
CACHED_WORDS = 600_000
COMBINING = (b"\xcc", b"\xcd")  # first bytes of the marks that can join an ASCII letter
CHUNKS = "shard int, chunk int, shard_start long, n_ids long, doc_ids array<bigint>, lengths array<int>, planes array<array<binary>>"


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words.

    Word-level BPE never joins characters across white space, nor letters with
    a full stop or comma, so this gives the ids of the whole text. A tokenizer
    for which a probe shows otherwise gets whole texts.
    """

    PROBE = "\u00c9t\u00e9, don't STOP.\n\nna\u00efve..  12 x-y, \u00fcber."

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.known = tokenizer, {}
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {i: spell(chr(i))[0][0] for i in range(0xA0, 0x250)}  # how the vocabulary spells Latin letters
        self.by_word = self._by_word(self.PROBE.encode()) == self._whole(self.PROBE.encode())

    def encode(self, text: bytes) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        return self._by_word(text) if self.by_word else self._whole(text)

    def _whole(self, text: bytes) -> bytes:
        return _packed(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids)

    def _by_word(self, text: bytes) -> bytes:
        words = (text if any(mark in text for mark in COMBINING) else text.lower()).split()  # T and a mark may stay apart where t and the mark don't
        if new := set(words).difference(self.known):
            if len(self.known) > CACHED_WORDS:
                self.known, new = {}, set(words)
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: set[bytes]) -> None:
        known, tokenize, rest = self.known, self.tokenizer.model.tokenize, []
        ends = {end: self._whole(end) for end in (b".", b",")}
        for word in words:
            end = word[-1:] if word[-1:] in ends else b""
            core = word[:-1] if end else word
            letters = core.decode().lower()
            if letters.isalpha() and max(letters) < "\u0250":  # nothing to normalise or to cut
                if core not in known:
                    known[core] = _packed([t.id for t in tokenize(letters.translate(self.letters))])
                if end:
                    known[word] = known[core] + ends[end]
            else:
                rest.append(word)
        found = self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)
        known.update((w, _packed(e.ids)) for w, e in zip(rest, found, strict=True))


@lru_cache(maxsize=1)
def shared_encoder(vocabulary: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that later tasks know the words of earlier ones."""
    return WordEncoder(Tokenizer.from_str(vocabulary))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """Compressed planes of one block, the lowest first."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    planes = np.packbits(np.unpackbits(rows, axis=1, bitorder="little").T, axis=1) if bits else rows.T
    return [zstandard.compress(np.ascontiguousarray(p).tobytes(), 3) for p in planes]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The n ids of a block; 32 planes are bits and 4 are bytes."""
    rows = np.stack([np.frombuffer(zstandard.decompress(p), np.uint8) for p in planes])
    if len(planes) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n), axis=0, bitorder="little")
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, bits: bool = False,
                 block_ids: int = BLOCK_IDS, chunk_ids: int = CHUNK_IDS) -> None:
    """Encode ``documents`` with the tokenizer file and store them at ``path`` in ascending doc_id order.

    Every document ends with ``end_id``; one without text is that id alone.
    Documents without an id come first; those with equal ids stay side by side,
    ordered by text.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(Tokenizer.from_file(tokenizer).to_str())
    schema = to_arrow_schema(StructType.fromDDL(CHUNKS))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary.value)
        shard, chunk, start = TaskContext.get().partitionId(), 0, 0
        names, texts, size = [], [], 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            planes = [to_planes(ids[i : i + block_ids], bits) for i in range(0, len(ids), block_ids)]
            return pa.RecordBatch.from_pylist([{"shard": shard, "chunk": chunk, "shard_start": start, "n_ids": len(ids), "doc_ids": names,
                                                "lengths": [len(t) // 4 for t in texts], "planes": planes}], schema)

        for batch in batches:
            for name, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
                names.append(name)
                texts.append(encoder.encode(text or b"") + end)
                size += len(texts[-1]) // 4
                if size >= chunk_ids:
                    yield row()
                    chunk, start, names, texts, size = chunk + 1, start + size, [], [], 0
        if names:
            yield row()

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, CHUNKS).write.parquet(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Chunks with ``start``, the number of ids before them in the whole store."""
    chunks = spark.read.schema(CHUNKS).parquet(path)
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))  # a row for each writing task
    before = shards.select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("before"))
    return chunks.join(before, "shard").withColumn("start", F.col("before") + F.col("shard_start")).drop("before")


def read_tokens(spark: SparkSession, path: str, block_ids: int = BLOCK_IDS) -> DataFrame:
    """One row per stored document: doc_id, start, and its ids as little-endian 32-bit integers."""
    schema = to_arrow_schema(StructType.fromDDL("doc_id long, start long, ids binary"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, planes in zip(*batch.columns, strict=True):
                lengths = lengths.values.to_numpy()
                left = int(lengths.sum())
                sizes = [min(block_ids, left - i) for i in range(0, left, block_ids)]
                ids = np.concatenate([from_planes(p, n) for p, n in zip(planes.as_py(), sizes, strict=True)]).tobytes()
                ends = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
                each = [ids[4 * a : 4 * b] for a, b in zip(ends.tolist(), ends[1:].tolist(), strict=False)]
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(ends[:-1] + start.as_py()), pa.array(each, pa.binary())], schema=schema)

    return token_index(spark, path).select("start", "doc_ids", "lengths", "planes").mapInArrow(decode, "doc_id long, start long, ids binary")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def store_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the documents' ids to the shared folder and report, from the files, where each document lies."""
    spark, path = documents.sparkSession, run_dir(documents.sparkSession, "tokens")
    write_tokens(documents, path, tokenizer or default_tokenizer())
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document in its token store."""
    return store_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))

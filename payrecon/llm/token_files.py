"""Token ids stored as wavelet matrices: compressed files that can be searched in place.

Each shard holds a range of documents in id order, cut into segments of about half a
million tokens.  A segment keeps one bit-plane per bit of the token ids; ranks over the planes
give any token, the count of a token and the places where it occurs without decoding the
rest.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrecon.llm.bpe import LETTERS, SIGNS, SPACE, WordTable, read_tokenizer, worker_table
from payrecon.session import scratch_folder

SEGMENT_TOKENS = 1 << 19
SEGMENT = pa.schema(
    {"shard": pa.int32(), "segment": pa.int32(), "n_tokens": pa.int64(), "ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()), "planes": pa.binary()}
)
# White space only separates words in this vocabulary.
BARE_WORDS = re.compile(f"{LETTERS}|{SIGNS}|[^{SPACE}]+")


class WaveletMatrix:
    """A sequence of unsigned integers as bit-planes, highest bit first.

    Each plane lists one bit per value in the order left by the planes above it, in
    which values with a 0 come before those with a 1.
    """

    def __init__(self, planes: list[np.ndarray], length: int):
        self.planes, self.length = planes, length
        self.ranks = None

    @classmethod
    def build(cls, values: np.ndarray, bits: int) -> "WaveletMatrix":
        planes = []
        for bit in range(bits - 1, -1, -1):
            ones = (values & values.dtype.type(1 << bit)) != 0
            planes.append(np.packbits(ones))
            values = np.concatenate([np.compress(~ones, values), np.compress(ones, values)])
        return cls(planes, len(values))

    def to_bytes(self) -> bytes:
        return b"".join(p.tobytes() for p in self.planes)

    @classmethod
    def from_bytes(cls, data: bytes, length: int) -> "WaveletMatrix":
        width = (length + 7) // 8
        return cls([np.frombuffer(data, np.uint8, width, i) for i in range(0, len(data), width)] if width else [], length)

    def values(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.length).astype(bool)
            above = np.empty_like(out)
            above[np.concatenate([np.flatnonzero(~ones), np.flatnonzero(ones)])] = out
            out = above | ones.astype(out.dtype) << out.dtype.type(bit)
        return out

    def _rank(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones before each place of a plane, from one stored count per byte."""
        if self.ranks is None:
            self.ranks = [np.concatenate([[0], np.cumsum(np.bitwise_count(p), dtype=np.int64)]) for p in self.planes]
        plane = self.planes[level]
        inside = plane[np.minimum(at >> 3, len(plane) - 1)] >> (8 - (at & 7)).astype(np.uint8)
        return self.ranks[level][at >> 3] + np.where(at & 7, np.bitwise_count(inside), 0)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        at, out = np.asarray(at, np.int64), np.zeros(len(at), np.uint32)
        for level, plane in enumerate(self.planes):
            one = (plane[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
            before = self._rank(level, at)
            at = np.where(one, self.length - self.ranks[level][-1] + before, at - before)
            out = out << 1 | one
        return out

    def _block(self, value: int) -> tuple[int, int]:
        """Where the equal values stand below the last plane."""
        start, end = 0, self.length
        for level in range(len(self.planes)):
            a, b = self._rank(level, np.array([start, end]))
            if value >> (len(self.planes) - 1 - level) & 1:
                zeros = self.length - self.ranks[level][-1]
                start, end = int(zeros + a), int(zeros + b)
            else:
                start, end = int(start - a), int(end - b)
        return start, end

    def count(self, value: int) -> int:
        """How often a value occurs."""
        if not self.length or value >> len(self.planes):
            return 0
        start, end = self._block(value)
        return end - start

    def occurrences(self, value: int) -> np.ndarray:
        """All places of a value, in order: selects its bits from the last plane upwards."""
        if not self.count(value):
            return np.zeros(0, np.int64)
        at = np.arange(*self._block(value))
        for level in range(len(self.planes) - 1, -1, -1):
            bits = np.unpackbits(self.planes[level], count=self.length)
            one = value >> (len(self.planes) - 1 - level) & 1
            at = np.flatnonzero(bits == one)[at - (self.length - self.ranks[level][-1] if one else 0)]
        return at


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text", segment_tokens: int = SEGMENT_TOKENS
) -> None:
    """Write the token ids of all whole texts to the new folder ``path``.

    Documents stand in ascending order of ``id_col`` (null ids first), each followed by
    ``end_id``; a null or empty text has only that one.  There is one file per shard, a
    range of ids, with one row per segment.  A document is never cut: a very long one
    makes a longer segment.
    """
    bits = max(WordTable(tokenizer_json).tokenizer.get_vocab_size(with_added_tokens=True) - 1, end_id).bit_length()
    end = np.array([end_id], np.int32).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, shard = worker_table(tokenizer_json, BARE_WORDS), TaskContext.get().partitionId()
        ids: list[pa.Array] = []
        packed: list[bytes] = []
        segment = size = 0

        def flush() -> pa.RecordBatch:
            lengths = [len(p) // 4 for p in packed]
            flat = np.frombuffer(b"".join(packed), np.uint32)
            flat = flat.astype(np.uint16) if bits <= 16 else flat
            matrix = WaveletMatrix.build(flat, bits)
            row = {
                "shard": [shard],
                "segment": [segment],
                "n_tokens": [len(flat)],
                "ids": [pa.concat_arrays(ids).to_pylist()],
                "lengths": [lengths],
                "planes": [matrix.to_bytes()],
            }
            return pa.RecordBatch.from_pydict(row, SEGMENT)

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids.append(part.column(0).cast(pa.int64()))
                packed += [table.encode(t.as_py()) + end for t in part.column(1)]
                size += sum(map(len, packed[-part.num_rows :])) // 4
                if size >= segment_tokens:
                    yield flush()
                    ids, packed, size, segment = [], [], 0, segment + 1
        if packed:
            yield flush()

    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    schema = "shard int, segment int, n_tokens long, ids array<long>, lengths array<long>, planes binary"
    ordered.mapInArrow(encode, schema).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every stored document.

    ``start`` counts the tokens of all documents before it; the checksum covers its ids
    as little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                lengths = np.asarray(row["lengths"].values, np.int64)
                tokens = WaveletMatrix.from_bytes(row["planes"].as_py(), row["n_tokens"].as_py()).values().astype("<u4")
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(tokens[e - n : e]) for e, n in zip(ends, lengths)]
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": row["ids"].values, "start": row["before"].as_py() + ends - lengths, "n_tokens": lengths, "ids_crc32": pa.array(sums, pa.int64())}
                )

    files = spark.read.parquet(path)
    sizes = files.select("shard", "segment", "n_tokens")
    # Totals of whole shards run over one row per file, those of segments within a shard.
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("all")).withColumn("shard_start", F.sum("all").over(Window.orderBy("shard")) - F.col("all"))
    inside = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("segment")) - F.col("n_tokens")
    starts = sizes.withColumn("inside", inside).join(shards, "shard").select("shard", "segment", (F.col("inside") + F.col("shard_start")).alias("before"))
    return files.join(F.broadcast(starts), ["shard", "segment"]).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_document_tokens(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files in the shared folder, then read the files back."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    path = scratch_folder(spark, "token-files")
    write_token_files(docs, path, read_tokenizer(tokenizer_path, "word_bpe_49k.json"))
    return read_token_files(spark, path)

"""Byte-pair encoding through a table of distinct words, and exact decoding.

Texts are split into words that the tokenizer never merges across, each word is
encoded once, and its ids are put back at every position where it stands.  Words that
are common across the corpus are encoded once for all and broadcast, a table of at most
``common_words`` rows; the others are encoded once per partition, since moving their
positions between machines would cost far more than encoding them.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payrecon.session import cut_lineage

# White space as the tokenizers see it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters before any other ASCII character, and ASCII signs before a letter, digit or blank,
# are words that the model can encode by itself; anything else runs up to the next white space.
LETTERS = r"[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+(?=[\x00-@\[-`{-\x7f]|\Z)"
SIGNS = r"[!-&(-/:-@\[-`{-~]+(?=[A-Za-z0-9 \n]|\Z)"
# A word takes the one blank before it; the last blank of a longer run goes to the next word.
WORDS = re.compile(f" ?{LETTERS}| ?{SIGNS}| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
PLAIN = re.compile(f" ?(?:{LETTERS}|{SIGNS})")


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in plain)}


class Splitter:
    """Splits texts into words that the tokenizer never merges across; special tokens stand alone.

    Where the tokenizer ignores case, A to Z become lower case, so that words repeat more often.
    """

    def __init__(self, tokenizer_json: str, words: re.Pattern = WORDS):
        special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.words, self.lower = words, '"Lowercase"' in tokenizer_json

    def split(self, text: str) -> list[str]:
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return [w for i, p in enumerate(parts) for w in ([p] if i % 2 else self._words(p))]
        return self._words(text)

    def _words(self, text: str) -> list[str]:
        return self.words.findall(text.encode().lower().decode() if self.lower else text)


class WordTable(dict):
    """The ids of each word, encoded at its first use; ``common`` holds those known beforehand.

    Ids are kept as the bytes of native 32-bit integers.  A table that outgrows ``keep``
    words starts anew between texts.
    """

    common: dict[str, bytes] = {}

    def __init__(self, tokenizer_json: str, words: re.Pattern = WORDS, keep: int = 250_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.lower = '"Lowercase"' in tokenizer_json
        self.split, self.keep = Splitter(tokenizer_json, words).split, keep

    def __missing__(self, word: str) -> bytes:
        ids = self.common.get(word)
        if ids is None:
            if PLAIN.fullmatch(word):
                piece = (word.lower() if self.lower else word).encode().decode("latin-1").translate(self.letters)
                found = [t.id for t in self.model.tokenize(piece)]
            else:
                found = self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = array("i", found).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text, put together from those of its words."""
        if len(self) > self.keep:
            self.clear()
        return b"".join(map(self.__getitem__, self.split(text or "")))


@lru_cache(maxsize=1)
def worker_table(tokenizer_json: str, words: re.Pattern = WORDS) -> WordTable:
    """The word table of this Python worker, which its later tasks go on using."""
    return WordTable(tokenizer_json, words)


def id_lists(packed: list[bytes]) -> pa.ListArray:
    """An Arrow list of ids from the packed ids of each text."""
    ends = np.cumsum([0, *(len(b) // 4 for b in packed)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def read_tokenizer(path: str | None, name: str) -> str:
    """The tokenizer file's JSON; ``path`` defaults to ``name`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def common_word_table(docs: DataFrame, tokenizer_json: str, text_col: str, common_words: int) -> dict[str, bytes]:
    """The ids of the corpus's most frequent words, each encoded once: ``common_words`` at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, counts = Splitter(tokenizer_json).split, Counter()

        def flush():
            out = pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})
            counts.clear()
            return out

        for batch in batches:
            for text in batch.column(0).drop_null():
                counts.update(split(text.as_py()))
                if len(counts) > 300_000:
                    yield flush()
        yield flush()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = worker_table(tokenizer_json)
        for batch in batches:
            words = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_pydict({"word": words, "ids": pa.array([table[w] for w in words], pa.binary())})

    counted = docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    counted = cut_lineage(counted, "word-counts")
    top = counted.orderBy(F.desc("n"), "word").limit(common_words).select("word")
    return {w: bytes(ids) for w, ids in top.mapInArrow(encode, "word string, ids binary").toLocalIterator()}


def piece_bytes(tokenizer_json: str) -> list[bytes]:
    """The bytes of every token id: the id-to-piece table, as long as the vocabulary."""
    model = json.loads(tokenizer_json)
    chars = {c: b for b, c in byte_letters().items()}
    pieces = {i: bytes(chars[c] for c in w) for w, i in model["model"]["vocab"].items()}
    pieces |= {t["id"]: t["content"].encode() for t in model["added_tokens"]}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


def _encoder(tokenizer_json: str, common: Broadcast):
    """Turns batches of (id, text) into (id, ids)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = worker_table(tokenizer_json)
        table.common = common.value
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                yield pa.RecordBatch.from_arrays([part.column(0), id_lists([table.encode(t.as_py()) for t in part.column(1)])], ["id", "ids"])

    return encode


def _decoder(pieces: list[bytes], names: list[str]):
    """Turns batches of (id, ids, ...) into (id, text, ...)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [pieces[i] for i in part.column(1).flatten().to_numpy().tolist()]
                ends = np.cumsum([0, *pc.list_value_length(part.column(1)).fill_null(0).to_pylist()]).tolist()
                texts = [b"".join(found[a:b]).decode("utf-8", "replace") for a, b in pairwise(ends)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string()), *part.columns[2:]], names)

    return decode


def encode_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", common_words: int = 200_000) -> DataFrame:
    """(``id_col``, ids): the whole text of every document as token ids.

    The ids equal the tokenizers library's own for the whole text without added special
    tokens; a null or empty text has none.  Repeated rows are encoded like any others.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_word_table(docs, tokenizer_json, text_col, common_words))
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(_encoder(tokenizer_json, common), f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, tokenizer_json: str, id_col: str = "doc_id", ids_col: str = "ids", keep: tuple[str, ...] = ()) -> DataFrame:
    """(``id_col``, text, then ``keep``): texts from token ids of a byte-level tokenizer.

    Ids are joined to their pieces; bytes that are no UTF-8 become replacement characters.
    """
    kinds = {f.name: f.dataType.simpleString() for f in encoded.schema}
    schema = ", ".join([f"id {kinds[id_col]}", "text string", *(f"`{k}` {kinds[k]}" for k in keep)])
    decode = _decoder(piece_bytes(tokenizer_json), ["id", "text", *keep])
    return encoded.select(id_col, ids_col, *keep).mapInArrow(decode, schema).withColumnRenamed("id", id_col)


def round_trip(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", common_words: int = 200_000) -> DataFrame:
    """(``id_col``, text, ids): encoded documents with the texts that their ids decode to.

    The same as encoding and then decoding, but each task does both in one Python worker.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_word_table(docs, tokenizer_json, text_col, common_words))
    encode, decode = _encoder(tokenizer_json, common), _decoder(piece_bytes(tokenizer_json), ["id", "text", "ids"])

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return decode(pa.RecordBatch.from_arrays([b.column(0), b.column(1), b.column(1)], ["id", "ids", "again"]) for b in encode(batches))

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(both, f"id {kind}, text string, ids array<int>").withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode all documents with the byte-level tokenizer, with digests of both."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return round_trip(docs, read_tokenizer(tokenizer_path, "byte_bpe_50k.json")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )

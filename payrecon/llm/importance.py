"""Importance resampling: draw documents that resemble a target set of texts.

Features are hashed into buckets, and a bucket gains what makes it commoner in the target
than in the corpus.  Every document gets the mean gain of its features plus Gumbel noise
made from its id, and the highest scores are drawn, which samples without replacement.

Most features are a few frequent words and pairs.  Those form the head of the vocabulary,
broadcast with the checksum state after each word and the bucket of each pair; the rest
take their checksum directly.  Both give the same buckets, so totals are exact.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrecon.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Runs of letters, digits and characters beyond ASCII, in UTF-8.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
UNIFORM = 4294967296


class _Head(dict):
    """Known values of frequent features; others are worked out and not kept."""

    def __init__(self, known: dict, other):
        super().__init__(known)
        self.other = other

    def __missing__(self, key):
        return self.other(key)


@dataclass
class Vocabulary:
    """Buckets of word runs, with the frequent words and pairs looked up."""

    words: list[bytes]
    pairs: list[tuple[bytes, bytes]]
    buckets: int
    longest: int

    def hasher(self):
        """A function from a text's words to the buckets of all runs of 1 to ``longest`` words."""
        states = _Head({w: crc32(w) for w in self.words}, crc32)
        pair_bucket = lambda pair: crc32(b" " + pair[1], states[pair[0]]) % self.buckets
        pairs = _Head({p: pair_bucket(p) for p in self.pairs}, pair_bucket)

        def buckets(words: list[bytes]) -> np.ndarray:
            found = [np.fromiter(map(states.__getitem__, words), np.int64, len(words)) % self.buckets]
            if self.longest > 1 and len(words) > 1:
                found.append(np.fromiter(map(pairs.__getitem__, zip(words, words[1:])), np.int64, len(words) - 1))
            for n in range(3, self.longest + 1):
                runs = zip(*(words[i:] for i in range(n)))
                found.append(np.fromiter((crc32(b" " + b" ".join(r[1:]), states[r[0]]) for r in runs), np.int64, max(len(words) - n + 1, 0)) % self.buckets)
            return np.concatenate(found)

        return buckets


def text_words(text: pa.StringScalar) -> list[bytes]:
    """The words of a text in order, A to Z in lower case."""
    return WORD.findall(text.as_buffer().to_pybytes().lower()) if text.is_valid else []


def feature_counts(texts: DataFrame, buckets: int, longest: int, head_share: float, keep: int = 500_000) -> DataFrame:
    """(bucket, word, next, n): features per bucket, and rows for frequent words and pairs.

    Each task counts distinct runs of words and starts anew beyond ``keep`` of them, so
    memory is bounded and every run is counted.  Those that hold at least ``head_share``
    of a count are reported by name too, with a null bucket: at most 1 / ``head_share``
    words or pairs each time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Vocabulary([], [], buckets, 1).hasher()
        runs = [Counter() for _ in range(longest)]

        def flush() -> pa.RecordBatch:
            totals = np.zeros(buckets, np.int64)
            named = []
            for n, counts in enumerate(runs):
                if counts:
                    np.add.at(totals, hasher([b" ".join(r) for r in counts] if n else list(counts)), np.fromiter(counts.values(), np.int64, len(counts)))
                if n < 2:
                    least = head_share * counts.total()
                    named += [((r if n else (r, None)), c) for r, c in counts.items() if c >= least]
                counts.clear()
            used = np.flatnonzero(totals)
            columns = [used.tolist() + [None] * len(named)] + [[None] * len(used) + [k[i] for k, _ in named] for i in (0, 1)] + [totals[used].tolist() + [c for _, c in named]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary(), pa.int64()))], ["bucket", "word", "next", "n"])

        for batch in batches:
            for text in batch.column(0):
                words = text_words(text)
                runs[0].update(words)
                for n in range(2, longest + 1):
                    runs[n - 1].update(zip(*(words[i:] for i in range(n))))
                if sum(map(len, runs)) > keep:
                    yield flush()
        yield flush()

    return texts.mapInArrow(count, "bucket int, word binary, next binary, n long").groupBy("bucket", "word", "next").agg(F.sum("n").alias("n"))


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target and in the corpus, each count one higher."""
    t, s = target.astype(np.float64), corpus.astype(np.float64)
    ratio = ((t + 1) * (s.sum() + len(s))) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def gumbel_noise(id_col: str, seed: int) -> Column:
    """Thousandths of a standard Gumbel variable made from the id, the same on every run."""
    part = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((part + 0.5) / UNIFORM)))


def draw_highest(scored: DataFrame, percent: int, min_words: int) -> DataFrame:
    """Add the rank of the drawn documents, by score downwards and then by id.

    Scores are whole thousandths, so the table of distinct scores stays small at any
    size, and gives each score the number of documents above it.  Noise spreads the
    documents over thousands of scores, which are numbered apart.
    """
    able = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    counts = cut_lineage(scored.where(able).groupBy("score").agg(F.count("*").alias("n")), "score-counts")
    drawn = (counts.agg(F.sum("n")).first()[0] or 0) * percent // 100
    places = counts.select("score", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("above")).where(F.col("above") < drawn)
    least = places.agg(F.min("score")).first()[0]
    none = F.lit(None).cast("long")
    if least is None:
        return scored.withColumn("rank", none)
    rank = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("id"))
    high = scored.where(able & (F.col("score") >= least)).join(places, "score").withColumn("rank", rank)
    return high.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("above").unionByName(
        scored.where(~able | (F.col("score") < least)).withColumn("rank", none)
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 10,
    min_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    head_words: int = 50_000,
    seed: int = 2024,
) -> DataFrame:
    """(``id_col``, n_features, weight, score, rank) for every document.

    ``percent`` of the documents with ``min_words`` words or more are drawn, those of the
    highest scores, ties to the smaller id; rank counts them from 1 and is null for the
    others.  ``target`` has a column of the same name with the texts to resemble.  Null
    and empty texts have no features and weight 0.  Rows without an id count in the totals
    but have no score and are not drawn; repeated rows are drawn like any others.
    """

    def totals(texts: DataFrame) -> tuple[np.ndarray, DataFrame]:
        counted = cut_lineage(feature_counts(texts.select(text_col), buckets, longest, 2 / head_words), "feature-counts")
        out = np.zeros(buckets, np.int64)
        for bucket, n in counted.where("bucket is not null").select("bucket", "n").collect():
            out[bucket] = n
        return out, counted

    corpus, counted = totals(docs)
    head = counted.where("bucket is null").orderBy(F.desc("n"), "word", "next").limit(head_words).select("word", "next").collect()
    gains = bucket_gains(totals(target)[0], corpus)
    words = [bytes(w) for w, after in head if after is None]
    shared = docs.sparkSession.sparkContext.broadcast((Vocabulary(words, [(bytes(w), bytes(x)) for w, x in head if x is not None], buckets, longest), gains))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, gain = shared.value
        hasher = vocabulary.hasher()
        for batch in batches:
            found = []
            for text in batch.column(1):
                words = text_words(text)
                features = hasher(words)
                found.append((len(words), len(features), int(gain[features].sum()) // max(len(features), 1)))
            counts = np.array(found, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, counts.T)], ["id", "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    weighed = docs.select(id_col, text_col).mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long")
    scored = cut_lineage(weighed.withColumn("score", F.col("weight") + gumbel_noise("id", seed)), "document-scores")
    return draw_highest(scored, percent, min_words).select(
        F.col("id").alias(id_col), "n_features", "weight", "score", "rank"
    )


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight all documents by their likeness to the benchmark's texts and draw a tenth."""
    docs, target = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target)

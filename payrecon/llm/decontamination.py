"""Find benchmark passages in documents, edited copies included.

Pairs of neighbouring words of the test items seed the search.  The edits of a copy split
its matching words into at most one run more than there are edits, so a copy that scores
``s`` keeps at least ``s - 1`` pairs whole.  An item can therefore leave out its commonest
pairs, all but ``SEEDS`` of that number, and still every copy holds ``SEEDS`` of the others
close together.  There, Smith-Waterman alignment compares the item with the words around.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm.words import BY_ALNUM, Hasher, ngrams, text_slices

FOUND = "doc_id long, item_id long, score double, first_word long"
SEEDS = 2
# The least score that counts, however short the item.
LEAST = 4


def align(items: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best local alignment of each row of ``items`` with that of ``windows``: score, first word.

    Words are hashes, 0 for none.  A match counts 1, a changed, missing or extra word -1.
    """
    place = np.arange(windows.shape[1] + 1, dtype=np.int64)
    # A cell holds its score times ``unit`` plus the place in the window where its alignment begins.
    unit = len(place)
    above = np.tile(place, (len(items), 1))
    best = np.zeros(len(items), np.int64)
    for k in range(items.shape[1]):
        word = items[:, k : k + 1]
        step = np.where((windows == word) & (word != 0), unit, -unit)
        row = np.maximum(above - unit, place)
        np.maximum(row[:, 1:], above[:, :-1] + step, out=row[:, 1:])
        # A gap in the item costs one per word passed: a running maximum along the row.
        above = np.maximum.accumulate(row + place * unit, axis=1) - place * unit
        np.maximum(best, above.max(axis=1), out=best)
    return best // unit, best % unit


def _item_words(items: list[tuple[int, str]]) -> list[tuple[int, np.ndarray]]:
    hasher, out = Hasher(), []
    for key, text in items:
        data = np.frombuffer(text.encode(), np.uint8)
        out.append((key, hasher.words(data, np.array([0, len(data)]), BY_ALNUM)[0]))
    return out


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_share: float = 0.4,
    min_score: int = 12,
    short_words: int = 20,
    short_share: float = 0.6,
    items_per_pass: int = 50_000,
) -> DataFrame:
    """(doc_id, item_id, score, first_word): the test items that each document holds.

    An item counts as held when its alignment score, words matched less words edited,
    reaches ``min_score`` or ``min_share`` of the item's words.  A stock phrase can make up
    much of an item with fewer than ``short_words`` words; there the share is
    ``short_share``.  Case and punctuation are ignored.  Items shorter than ``LEAST``
    words, null ones and null or empty documents match nothing; repeated items and
    documents each give rows of their own.
    The items are searched ``items_per_pass`` at a time, which bounds what is broadcast.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    chosen = benchmark.where("item_id is not null and text is not null").select("item_id", "text")

    def needed(sizes: np.ndarray) -> np.ndarray:
        share = np.where(sizes < short_words, short_share, min_share)
        return np.maximum(np.ceil(np.minimum(share * sizes, min_score)), LEAST).astype(np.int64)

    parts = max(-(-chosen.count() // items_per_pass), 1)
    out = None
    for part in range(parts):
        rows = chosen.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        found = _search(spark, texts, _item_words([tuple(r) for r in rows]), needed)
        out = found if out is None else out.unionByName(found)
    return out


def _search(spark, texts: DataFrame, items: list[tuple[int, np.ndarray]], score_needed: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    items = [(key, words) for key, words in items if len(words) >= LEAST]
    if not items:
        return spark.createDataFrame([], FOUND)
    sizes = np.array([len(words) for _, words in items])
    needed = score_needed(sizes)
    grams = [ngrams(words, 2) for _, words in items]
    known = spark.sparkContext.broadcast(np.unique(np.concatenate(grams)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = Hasher(), np.zeros(len(known.value), np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text")):
                seen = ngrams(hasher.words(data, offsets, BY_ALNUM)[0], 2)
                at = _where(known.value, seen)
                total += np.bincount(at[at >= 0], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["gram", "n"])

    counts = np.zeros(len(known.value), np.int64)
    # One row per n-gram of this pass's items at most.
    for gram, total in texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect():
        counts[gram] = total
    seeds = []
    for number, own in enumerate(grams):
        often = counts[np.searchsorted(known.value, own)]
        rare = np.argsort(often, kind="stable")[: len(own) - (needed[number] - 1) + SEEDS]
        seeds += [(int(own[p]), number, int(p)) for p in rare]
    seeds.sort()
    table = spark.sparkContext.broadcast((np.array([s[0] for s in seeds], np.uint64), np.array([s[1:] for s in seeds], np.int64), items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        keys, places, items = table.value
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                words, begins = hasher.words(data, offsets, BY_ALNUM)
                seen = ngrams(words, 2)
                at = np.flatnonzero(_where(keys, seen) >= 0)
                low, high = np.searchsorted(keys, seen[at], "left"), np.searchsorted(keys, seen[at], "right")
                hit = np.repeat(at, high - low)
                seed = np.arange(len(hit)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)
                item, begin = places[seed, 0], hit - places[seed, 1]
                doc = np.searchsorted(begins, hit, "right") - 1
                order = np.lexsort([hit, doc, item])
                item, begin, doc, hit = item[order], begin[order], doc[order], hit[order]
                # A copy is shorter than two items, as every extra word takes a match to make up for.
                near = np.arange(len(hit) - SEEDS + 1)
                last = near + SEEDS - 1
                near = near[(item[last] == item[near]) & (doc[last] == doc[near]) & (hit[last] - hit[near] < 2 * sizes[item[near]])]
                # Seeds of one copy point at about the same beginning; one alignment covers them.
                spots = np.unique(np.stack([doc, item, begin // 8])[:, near], axis=1)
                for i in range(0, spots.shape[1], 500):
                    d, k, b = spots[:, i : i + 500]
                    longest = int(sizes[k].max())
                    item_words = np.zeros((len(k), longest), np.uint64)
                    for row, x in enumerate(k):
                        item_words[row, : sizes[x]] = items[x][1]
                    around = (b * 8 - longest)[:, None] + np.arange(3 * longest + 8)
                    inside = (around >= begins[d][:, None]) & (around < begins[d + 1][:, None])
                    windows = np.where(inside, words[np.clip(around, 0, len(words) - 1)], 0)
                    score, start = align(item_words, windows)
                    good = score >= needed[k]
                    if good.any():
                        d, k, start = d[good], k[good], around[good, start[good]]
                        yield pa.RecordBatch.from_arrays(
                            [
                                batch.column("doc_id").take(pa.array(first + d)),
                                pa.array([items[x][0] for x in k], pa.int64()),
                                pa.array(score[good] / sizes[k]),
                                pa.array(start - begins[d]),
                            ],
                            ["doc_id", "item_id", "score", "first_word"],
                        )

    found = texts.mapInArrow(search, FOUND)
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"), F.min("first_word").alias("first_word"))


def _where(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The place of each value among the sorted keys, -1 if absent."""
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[at] == values, at, -1)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items each document holds, whole or edited."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))

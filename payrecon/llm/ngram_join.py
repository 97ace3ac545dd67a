"""Exact Jaccard join of texts over word n-grams, as a blocked sparse product.

Think of a matrix with a row per distinct text and a column per n-gram.  Two texts that
are similar enough must meet in one of each text's first columns, when every text lists
its columns in one common order, rare ones first.  The product runs over those columns
only: per pair it accumulates the shared columns, and drops pairs that the two sizes or
the columns left over rule out.  Surviving pairs are counted exactly on their full rows.
Near copies share dozens of columns that hold the same texts; those become one column
with a weight, so the product handles a few rows a text instead of a quarter of its n-grams.

A column may hold very many near copies.  They are first compared with a few hubs, round
after round, so that nearly all of them already share a component; only pairs of different
components are multiplied out, which finds every link that can still join components.
There a component first shows only a few of its texts in each column, and of the pairs
that meet it tries a few first: most are settled once it is joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrecon.llm.words import Hasher, mix, ngrams, text_slices
from payrecon.operators.components import connected_components
from payrecon.session import cut_lineage

LEVEL_BITS = 24
FILTER_BITS = 27
HUBS = 6
HUBS_TRIED = 3
PRODUCTS_PER_COLUMN = 4  # pairs multiplied out per row cost less than another round
COLUMNS_PER_BLOCK = 1_000_000
GRAMS_HELD = 2_000_000
FIRST_TRIES = 16
FIRST_SHOWN = 32  # texts of one component that others meet in a column


def shingle_sets(texts: pa.Array, n: int, hasher: Hasher) -> Iterator[np.ndarray]:
    """The sorted distinct word n-grams of each text; a shorter text is one n-gram."""
    for _, data, offsets in text_slices(texts):
        words, begins = hasher.words(data, offsets)
        grams = ngrams(words, n)
        for a, b in zip(begins[:-1], begins[1:]):
            if b - a >= n:
                yield np.unique(grams[a : b - n + 1])
            else:
                yield ngrams(words[a:b], int(b - a)) if b > a else grams[:0]


def _set_key(grams: np.ndarray) -> int:
    """A hash of the whole set; equal sets are one row of the matrix."""
    total = np.array([np.bitwise_xor.reduce(mix(grams + np.uint64(1))), np.sum(grams), len(grams)], np.uint64)
    return int(ngrams(total, 3)[0].view(np.int64))


def _text_sets(docs: DataFrame, n: int) -> DataFrame:
    """(doc, key, size, mark) of every document, and n-grams met more than once within a task."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen, waiting, held = Hasher(), set(), [], 0

        def common() -> pa.RecordBatch:
            gram, count = np.unique(np.concatenate(waiting), return_counts=True)
            gram, count = gram[count > 1], count[count > 1]
            nothing = pa.nulls(len(gram), pa.int64())
            return pa.RecordBatch.from_arrays([nothing, pa.array(gram.view(np.int64)), pa.array(count), nothing, pa.array(np.ones(len(gram), bool))], names)

        names = ["doc", "key", "size", "mark", "is_gram"]
        for batch in batches:
            keys, sizes = [], []
            for grams in shingle_sets(batch.column(1), n, hasher):
                keys.append(_set_key(grams) if len(grams) else None)
                sizes.append(len(grams))
                if len(grams) and keys[-1] not in seen:
                    seen.add(keys[-1])
                    waiting.append(grams)
                    held += len(grams)
                    if held >= GRAMS_HELD:
                        yield common()
                        waiting, held = [], 0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), batch.column(2), pa.array(np.zeros(len(keys), bool))], names)
        if waiting:
            yield common()

    return docs.mapInArrow(read, "doc long, key long, size long, mark long, is_gram boolean")


def _common_levels(grams: DataFrame, most: int = 1_000_000) -> np.ndarray:
    """How common the n-grams of each hash range are, as a power of two; 0 for rare ones.

    The table only orders columns, so that two n-grams share an entry does no harm.
    """
    slot = F.shiftrightunsigned("key", 64 - LEVEL_BITS)
    top = grams.groupBy("key").agg(F.sum("size").alias("n")).where("n >= 8").groupBy(slot.alias("slot")).agg(F.max("n").alias("n")).orderBy(F.desc("n"), "slot").limit(most)
    levels = np.zeros(1 << LEVEL_BITS, np.uint8)
    found = top.select("slot", F.log2("n").cast("int").alias("level")).toPandas()
    levels[found["slot"].to_numpy(np.int64)] = found["level"].to_numpy(np.uint8)
    return levels


def _first_columns(texts: pa.Array, n: int, percent: int, levels: np.ndarray, hasher: Hasher, seen: set) -> Iterator[tuple[np.ndarray, int, int]]:
    """(columns, node, size) of each new text: the columns in which it must meet its like."""
    for grams in shingle_sets(texts, n, hasher):
        if not len(grams) or (key := _set_key(grams)) in seen:
            continue
        seen.add(key)
        order = np.argsort(levels[grams >> np.uint64(64 - LEVEL_BITS)], kind="stable")
        needed = -(-percent * len(grams) // 100)
        yield grams[order[: len(grams) - needed + 1]], key, len(grams)


def _listed(parts: list[tuple[np.ndarray, int, int]]) -> tuple[np.ndarray, ...]:
    """Per column of all texts: its n-gram, the text's number in ``parts``, and its place there."""
    count = [len(g) for g, _, _ in parts]
    place = np.concatenate([np.arange(c, dtype=np.int32) for c in count])
    return np.concatenate([g for g, _, _ in parts]), np.repeat(np.arange(len(parts), dtype=np.int32), count), place


def _pack(values: np.ndarray) -> bytes:
    """Compress integers byte plane by byte plane, so that small ones take little room."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: pa.Scalar, count: int, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data.as_buffer(), count * size, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, count).T).view(kind).ravel()


SHARED = "gram long, node long, size int, place int"


def _merged(gram: np.ndarray, node: np.ndarray, size: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
    """Make columns that hold the same texts one, named by a hash of those, with its weight.

    Rows come in order of their columns.  Each text keeps its first place among them.
    """
    begins = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]])[: len(gram)])
    count = np.diff(begins, append=len(gram))
    texts = np.repeat(mix(np.add.reduceat(mix(node.view(np.uint64)), begins)), count) if len(gram) else gram
    order = np.lexsort((node, texts))
    texts, node, size, place = texts[order], node[order], size[order], place[order]
    begins = np.flatnonzero(np.concatenate([[True], (texts[1:] != texts[:-1]) | (node[1:] != node[:-1])])[: len(gram)])
    first = np.minimum.reduceat(place, begins) if len(gram) else place
    return texts[begins], node[begins], size[begins], first, np.diff(begins, append=len(gram))


def _rare_columns(docs: DataFrame, n: int, percent: int, levels, hot: int, blocks: int) -> DataFrame:
    """The columns, below level ``hot``, that several texts share.

    The matrix is cut into ``blocks`` ranges of n-grams.  A task packs its part of each
    range, and one group per range finds the columns with more than one text.  Columns
    that hold the same texts come back as one, ``weight`` telling how many they were.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen, parts, held = Hasher(), set(), [], 0

        def flush() -> pa.RecordBatch:
            gram, row, place = _listed(parts)
            rare = levels.value[gram >> np.uint64(64 - LEVEL_BITS)] < hot
            gram, row, place = gram[rare], row[rare], place[rare]
            order = np.argsort(gram)
            gram, row, place = gram[order], row[order], place[order]
            node, size = (np.array([p[i] for p in parts], np.int64) for i in (1, 2))
            block = ((gram >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
            number, start = np.unique(block, return_index=True)
            out = []
            for k, a, b in zip(number, start, [*start[1:], len(gram)]):
                rows, local = np.unique(row[a:b], return_inverse=True)
                out.append((int(k), int(b - a), len(rows), _pack(np.diff(gram[a:b], prepend=np.uint64(0))), _pack(local.astype(np.int32)), _pack(place[a:b]), _pack(node[rows]), _pack(size[rows].astype(np.int32))))
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in out], schema)

        for batch in batches:
            for part in _first_columns(batch.column(0), n, percent, levels.value, hasher, seen):
                parts.append(part)
                held += len(part[0])
                if held >= 2_000_000:
                    yield flush()
                    parts, held = [], 0
        if parts:
            yield flush()

    def meet(table: pa.Table) -> pa.Table:
        found = []
        for b in range(table.num_rows):
            count, rows = table["columns"][b].as_py(), table["rows"][b].as_py()
            local = _unpack(table["row"][b], count, np.int32)
            found.append((
                np.cumsum(_unpack(table["gram"][b], count, np.uint64), dtype=np.uint64),
                _unpack(table["node"][b], rows, np.int64)[local],
                _unpack(table["size"][b], rows, np.int32)[local],
                _unpack(table["place"][b], count, np.int32),
            ))
        gram, node, size, place = (np.concatenate(c) for c in zip(*found))
        del found
        # Only columns met twice can be shared; copies of a text in several tasks count once.
        order = np.argsort(gram, kind="stable")
        same = np.diff(gram[order]) == 0
        order = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
        order = order[np.lexsort((node[order], gram[order]))]
        gram, node, size, place = gram[order], node[order], size[order], place[order]
        new = np.ones(len(gram), bool)
        new[1:] = (gram[1:] != gram[:-1]) | (node[1:] != node[:-1])
        gram, node, size, place = gram[new], node[new], size[new], place[new]
        _, count = np.unique(gram, return_counts=True)
        many = np.repeat(count, count) > 1
        gram, node, size, place, weight = _merged(*(c[many] for c in (gram, node, size, place)))
        return pa.table([pa.array(c) for c in (gram.view(np.int64), node, size, place, weight)], ["gram", "node", "size", "place", "weight"])

    packed = ["gram", "row", "place", "node", "size"]
    schema = pa.schema([("block", pa.int32()), ("columns", pa.int32()), ("rows", pa.int32()), *((c, pa.binary()) for c in packed)])
    cut = docs.select("text").mapInArrow(read, "block int, columns int, rows int, " + ", ".join(f"{c} binary" for c in packed))
    met = cut.groupBy("block").applyInArrow(meet, f"{SHARED}, weight long")
    return met.groupBy("gram", "node").agg(F.first("size").alias("size"), F.min("place").alias("place"), F.sum("weight").alias("weight"))


def _hot_columns(docs: DataFrame, n: int, percent: int, levels, hot: int) -> DataFrame:
    """The columns of level ``hot`` and above; no task holds a whole column."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = Hasher(), set()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                parts = list(_first_columns(batch.column(0).slice(start, 500), n, percent, levels.value, hasher, seen))
                if not parts:
                    continue
                gram, row, place = _listed(parts)
                common = levels.value[gram >> np.uint64(64 - LEVEL_BITS)] >= hot
                gram, row, place = gram[common], row[common], place[common]
                node, size = (np.array([p[i] for p in parts], np.int64)[row] for i in (1, 2))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (gram.view(np.int64), node, size.astype(np.int32), place)], ["gram", "node", "size", "place"])

    return docs.select("text").mapInArrow(read, SHARED).distinct().withColumn("weight", F.lit(1).cast("long"))


def _mark_filter(marks: DataFrame) -> np.ndarray:
    """A bitmap that holds the hash range of every given mark: 16 MB whatever their number."""
    slot = F.shiftrightunsigned("mark", 64 - FILTER_BITS) + 1
    rows = marks.groupBy(F.bitmap_bucket_number(slot).alias("b")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for r in rows:
        bits[(r["b"] - 1) * 4096 : r["b"] * 4096] = np.frombuffer(r["bits"], np.uint8)
    return bits


def _node_texts(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """(node, text) of each node in ``pairs``: its compressed text, far smaller than its n-grams.

    Texts are found by their marks, so that no n-gram is made again to find them.
    """
    nodes = pairs.select(F.col("a").alias("key")).distinct().union(pairs.select("b").distinct()).distinct()
    marks = cut_lineage(sets.join(nodes, "key").groupBy(F.col("key").alias("node")).agg(F.min("mark").alias("mark")), "node-marks")
    wanted = docs.sparkSession.sparkContext.broadcast(_mark_filter(marks))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, bits = set(), wanted.value
        for batch in batches:
            mark = batch.column(1).to_numpy()
            slot = mark.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
            rows = np.flatnonzero(bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
            for start in range(0, len(rows), 500):
                found = []
                for row in rows[start : start + 500].tolist():
                    if (key := int(mark[row])) not in seen and batch.column(0)[row].is_valid:
                        seen.add(key)
                        text = batch.column(0)[row].as_buffer()
                        found.append({"mark": key, "packed": pa.compress(text, "zstd", asbytes=True), "bytes": text.size})
                yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([("mark", pa.int64()), ("packed", pa.binary()), ("bytes", pa.int64())])
    found = docs.select("text", "mark").mapInArrow(read, "mark long, packed binary, bytes long")
    texts = found.join(marks, "mark").groupBy("node").agg(F.first(F.struct("packed", "bytes")).alias("text"))
    return cut_lineage(texts, "node-texts")


def _linked(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Those pairs (a, b) whose exact overlap reaches the threshold."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()

        def sets(column: pa.StructArray) -> Iterator[np.ndarray]:
            packed, size = column.field("packed"), column.field("bytes").to_pylist()
            return shingle_sets(pa.array([pa.decompress(t.as_buffer(), s, "zstd", asbytes=True) for t, s in zip(packed, size)], pa.large_binary()), n, hasher)

        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part, keep = batch.slice(start, 200), []
                for x, y in zip(sets(part.column("x")), sets(part.column("y"))):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * both >= percent * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = texts.select(F.col("node").alias("a"), F.col("text").alias("x"))
    two = texts.select(F.col("node").alias("b"), F.col("text").alias("y"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "x", "y").mapInArrow(count, "a long, b long")


def _joining_links(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Links among ``pairs`` (a, b, and their components x, y) that join all components which any link joins.

    Every component tries a few pairs, then four times as many; a pair is left out only
    when other links have already joined its two components.
    """
    links, tries = None, FIRST_TRIES
    while True:

        def some(side: str) -> DataFrame:
            rank = F.row_number().over(Window.partitionBy(side).orderBy(F.xxhash64("a", "b"), "a", "b"))
            return pairs.withColumn("rank", rank).where(F.col("rank") <= tries).drop("rank")

        tried = cut_lineage(some("x").union(some("y")).distinct(), "tried-pairs")
        found = cut_lineage(_linked(tried.select("a", "b"), texts, n, percent), "other-links")
        links = links.unionByName(found) if links else found
        pairs = pairs.join(tried, ["a", "b"], "left_anti")
        if pairs.isEmpty():
            return links
        joined = connected_components(tried.join(found, ["a", "b"]), "x", "y")
        for side in ("x", "y"):
            renamed = joined.select(F.col("node").alias(side), "component")
            pairs = pairs.join(renamed, side, "left").select("a", "b", *(F.coalesce("component", c).alias(c) if c == side else c for c in ("x", "y")))
        pairs = cut_lineage(pairs.where("x != y"), "other-pairs")
        if pairs.isEmpty():
            return links
        tries *= 4


def _closest_hubs(met: DataFrame) -> DataFrame:
    """Pairs (a, b) of each text with the few hubs that share most columns with it."""
    counted = met.groupBy("node", "hub").agg(F.sum("weight").alias("n"))
    best = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("n"), "hub"))
    near = counted.withColumn("best", best).where(F.col("best") <= HUBS_TRIED)
    return near.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()


def _mixed_columns(placed: DataFrame) -> DataFrame:
    """The columns that hold texts of several components, each row with its share of the pairs between those."""
    by_part = placed.groupBy("gram", "part").agg(F.count("*").alias("n"))
    mixed = by_part.groupBy("gram").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("same")).where("n * n > same")
    return placed.join(mixed, "gram").select("gram", "node", "size", "place", "weight", "known", "part", ((F.col("n") - F.col("same") / F.col("n")) / 2).alias("products"))


def _hubs_elsewhere(placed: DataFrame, turn: int) -> DataFrame:
    """Each row of the mixed columns with a hub of its column that lies in another component."""
    rank = F.struct(-F.col("known"), F.xxhash64("node", F.pmod("gram", F.lit(HUBS)), F.lit(turn)))
    least = placed.groupBy("gram", "part").agg(F.min(F.struct(rank.alias("rank"), "node", "size", "place")).alias("h"))
    first = least.withColumn("k", F.row_number().over(Window.partitionBy("gram").orderBy("h"))).where("k <= 2")
    two = first.groupBy("gram").agg(*(F.max(F.when(F.col("k") == k, F.struct("part", "h"))).alias(name) for k, name in ((1, "one"), (2, "two"))))
    hub = F.when(F.col("part") == F.col("one.part"), F.col("two.h")).otherwise(F.col("one.h"))
    joined = placed.join(two, "gram").withColumn("h", hub)
    return joined.select("node", "size", "place", "weight", F.col("h.node").alias("hub"), F.col("h.size").alias("hub_size"), F.col("h.place").alias("hub_place"))


def _needed(prefix: str, percent: int) -> Column:
    """How many n-grams a text and its ``prefix`` partner must share to link."""
    return F.ceil(percent * (F.col("size") + F.col(f"{prefix}_size")) / (100 + percent))


def _possible(prefix: str, percent: int) -> Column:
    """Whether the sizes, and the columns from this one on, leave room for the overlap.

    A pair that shares an earlier column was met there with more room.
    """
    size, other = F.col("size"), F.col(f"{prefix}_size")
    room = F.least(size - F.col("place"), other - F.col(f"{prefix}_place")) >= _needed(prefix, percent)
    return room & (F.least(size, other) * 100 >= F.greatest(size, other) * percent)


def _joined(parts: DataFrame, links: DataFrame) -> DataFrame:
    """The component of each text (node, known, part) once ``links`` have joined some."""
    ends = links
    for side, part in (("a", "x"), ("b", "y")):
        ends = ends.join(parts.select(F.col("node").alias(side), F.col("part").alias(part)), side)
    renamed = connected_components(ends, "x", "y").select(F.col("node").alias("part"), "component")
    return cut_lineage(parts.join(renamed, "part", "left").select("node", "known", F.coalesce("component", "part").alias("part")), "text-parts")


def _meeting_pairs(placed: DataFrame, percent: int, shown: int) -> DataFrame:
    """Pairs (a, b) that meet in a column and may link, with their different components (x, y).

    A component shows ``shown`` texts in each column at most.  Past its first columns a
    text has too few others for a link, so a linked pair shares more than ``least`` of the
    first ones, and both texts still hold so many from the first column on that they share.
    """
    ahead = F.sum("weight").over(Window.partitionBy("node").orderBy(F.desc("place")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    rank = F.row_number().over(Window.partitionBy("gram", "part").orderBy(F.xxhash64("node"), "node"))
    few = placed.withColumn("ahead", ahead).withColumn("rank", rank).where(F.col("rank") <= shown)
    other = few.select("gram", *(F.col(c).alias(f"other_{c}") for c in ("node", "size", "place", "part", "ahead")))
    least = F.greatest(F.lit(0), _needed("other", percent) - F.ceil(percent * F.greatest("size", "other_size") / 100))
    apart = (F.col("part") != F.col("other_part")) & (F.col("node") < F.col("other_node"))
    met = few.join(other, "gram").where(apart & _possible("other", percent) & (F.least("ahead", "other_ahead") > least))
    return met.select(F.col("node").alias("a"), F.col("other_node").alias("b"), F.col("part").alias("x"), F.col("other_part").alias("y")).distinct()


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 75, hot: int = 13) -> DataFrame:
    """(``id_col``, n_shingles, component_id) of every document.

    Texts are compared by their distinct word ``n``-grams, A to Z in lower case; a text
    with fewer words is one n-gram.  Two documents link when their shared n-grams are at
    least ``percent`` of all that either holds; a component is named by its smallest id.
    Null, empty and blank texts have no n-grams and link with nothing.  Repeated rows
    come back once each.  N-grams in 2 ** ``hot`` texts or more are spread over all tasks.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("mark"))
    read = cut_lineage(_text_sets(texts, n), "text-sets")
    sets = read.where("not is_gram")
    levels = spark.sparkContext.broadcast(_common_levels(read.where("is_gram")))

    total = sets.agg(F.sum("size")).first()[0] or 0
    blocks = 1 + total * (100 - percent) // 100 // COLUMNS_PER_BLOCK
    shared = _rare_columns(texts, n, percent, levels, hot, blocks)
    if (levels.value >= hot).any():
        shared = shared.unionByName(_hot_columns(texts, n, percent, levels, hot))
    shared = cut_lineage(shared, "shared-columns")

    # Texts try hubs of other components for as long as that saves much of what is left to multiply out.
    # Originals hold few n-grams of their own, so texts that share most of their columns make good hubs.
    known = shared.groupBy("node").agg((F.sum("weight") * 20 / F.first("size")).cast("int").alias("known"))
    parts, columns = cut_lineage(known.withColumn("part", F.col("node")), "text-parts"), shared
    tried, turn, before = None, 0, None
    while True:
        placed = cut_lineage(_mixed_columns(columns.join(parts, "node")), "mixed-columns")
        rows, products = placed.agg(F.count("*"), F.sum("products")).first()
        if not rows or products <= PRODUCTS_PER_COLUMN * rows or before and products > 0.8 * before:
            break
        pairs = _closest_hubs(_hubs_elsewhere(placed, turn).where(_possible("hub", percent)))
        pairs = cut_lineage(pairs.join(tried, ["a", "b"], "left_anti") if tried else pairs, "hub-pairs")
        found = cut_lineage(_linked(pairs, _node_texts(texts, sets, pairs), n, percent), "hub-links")
        tried = tried.unionByName(pairs) if tried else pairs
        if found.isEmpty():
            break
        parts = _joined(parts, found)
        columns = placed.select("gram", "node", "size", "place", "weight")
        turn, before = turn + 1, products

    # What is left: pairs of different components that meet in a column.
    shown = FIRST_SHOWN
    while rows:
        met = _meeting_pairs(placed, percent, shown)
        met = cut_lineage(met.join(tried, ["a", "b"], "left_anti") if tried else met, "other-pairs")
        if not met.isEmpty():
            parts = _joined(parts, _joining_links(met, _node_texts(texts, sets, met), n, percent))
            tried = tried.unionByName(met.select("a", "b")) if tried else met.select("a", "b")
        if placed.groupBy("gram", "part").count().where(F.col("count") > shown).isEmpty():
            break
        placed = cut_lineage(_mixed_columns(placed.select("gram", "node", "size", "place", "weight").join(parts, "node")), "mixed-columns")
        rows, shown = placed.count(), shown * 16
    parts = parts.select("node", F.col("part").alias("component"))

    named = sets.join(parts.withColumnRenamed("node", "key"), "key", "left").select("doc", "size", F.coalesce("component", "key").alias("part"))
    first = named.where("part is not null").groupBy("part").agg(F.min("doc").alias("component_id"))
    return named.join(first, "part", "left").select(
        F.col("doc").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose word 5-grams agree to three quarters or more."""
    return jaccard_components(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))

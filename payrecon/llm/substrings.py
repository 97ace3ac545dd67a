"""Remove long byte strings that an earlier document already holds.

A string of ``length`` bytes that also starts in a document with a smaller id is a copy.
Texts are kept in blocks.  Neighbouring strings with the same fingerprint form a segment,
cut by content alone, so that equal strings lie in segments with the same fingerprint.
The bytes of all segments with one fingerprint meet in one task.  Segments that are equal
from end to end are settled at once; where others remain, their suffixes are sorted by the
deep-shallow method, which brings equal strings together.  Bytes decide, never hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm.words import _BYTE, Hasher
from payrecon.session import cut_lineage

BLOCK_BYTES = 4 << 20
CHUNK = 1 << 17
SHALLOW = 48
SORTED_STRINGS = 1 << 18  # sorted at once, unless one fingerprint has more
FOLD = 4  # fingerprints of 32 bits are remembered 16 to a bit
PARTS = 1024
NULL_ID = 2**63 - 1
STORED_LEVEL, SENT_LEVEL = 6, 3  # whole texts are written twice and read three times, segments once


def deflate(data: bytes, level: int) -> bytes:
    return pa.Codec("zstd", compression_level=level).compress(data, asbytes=True)


def pack(values: np.ndarray) -> bytes:
    """Integers as compressed differences."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return len(steps).to_bytes(8, "little") + pa.compress(steps.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind=np.int64) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    raw = pa.decompress(data[8:], size * np.dtype(kind).itemsize, "zstd", asbytes=True) if size else b""
    return np.cumsum(np.frombuffer(raw, kind), dtype=kind)


class BlindTrie:
    """Strings of one length in order; a node holds only the place where its strings part."""

    def __init__(self):
        self.root = None

    def add(self, text: bytes, owner: int) -> None:
        if self.root is None:
            self.root = [len(text), text, [owner]]
            return
        node = self.root
        while node[0] < len(text):  # blindly down to some leaf
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        differ = int.from_bytes(text) ^ int.from_bytes(node[1])
        if not differ:
            node[2].append(owner)
            return
        place = len(text) - (differ.bit_length() + 7) // 8
        other, above, node = node[1][place], None, self.root
        while node[0] < place:
            above, node = node, node[1][text[node[0]]]
        leaf = [len(text), text, [owner]]
        if node[0] == place:
            node[1][text[place]] = leaf
            return
        split = [place, {other: node, text[place]: leaf}, None]
        if above is None:
            self.root = split
        else:
            above[1][text[above[0]]] = split

    def groups(self) -> Iterator[list[int]]:
        """The owners of each distinct string, in the order of the strings."""
        todo = [self.root] if self.root else []
        while todo:
            node = todo.pop()
            if node[2] is not None:
                yield node[2]
            else:
                todo += [node[1][b] for b in sorted(node[1], reverse=True)]


def _eight_bytes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    out = np.zeros(len(at), np.uint64)
    for k in range(8):
        out = out << np.uint64(8) | data[at + k]
    return out


def sort_suffixes(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by their first ``length`` bytes, and number their distinct strings.

    Returns the order and, along it, the number of each suffix's string.  The shallow part
    is a multikey quicksort on eight bytes at a time.  Of the suffixes that still agree,
    groups of equal strings are done; blind tries order the others.
    """
    shallow = min(SHALLOW, length // 8 * 8)
    order = np.arange(len(at))
    group = np.zeros(len(at), np.int64)
    for depth in range(0, shallow, 8):
        size = np.bincount(group, minlength=1)[group] if len(at) else group
        tied = np.flatnonzero(size > 1)
        key = _eight_bytes(data, at[order[tied]] + depth)
        by = np.lexsort((key, group[tied])) if depth else np.argsort(key, kind="stable")
        order[tied], key = order[tied[by]], key[by]
        fresh = np.ones(len(at), bool)
        fresh[1:] = group[1:] != group[:-1]
        fresh[tied[1:]] |= key[1:] != key[:-1]
        group = np.cumsum(fresh) - 1
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    ends = np.append(starts[1:], len(at))
    tied = np.flatnonzero(np.repeat(ends - starts > 1, ends - starts))
    mine, first = at[order[tied]], at[order[starts[group[tied]]]]
    equal = np.ones(len(tied), bool)
    for k in range(shallow, length):
        equal &= data[mine + k] == data[first + k]
    fresh = np.zeros(len(at), bool)
    fresh[starts] = True
    for g in np.unique(group[tied[~equal]]):
        a, b = starts[g], ends[g]
        trie = BlindTrie()
        for i in order[a:b].tolist():
            trie.add(data[at[i] + shallow : at[i] + length].tobytes(), i)
        for same in trie.groups():
            order[a : a + len(same)] = same
            fresh[a] = True
            a += len(same)
    return order, np.cumsum(fresh) - 1


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """(block, ids, ends, text): runs of whole documents, compressed."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0

        def flush() -> pa.RecordBatch:
            raw = b"".join(texts)
            ends = np.cumsum([len(t) for t in texts]).tolist()
            return pa.RecordBatch.from_pydict({"block": [number], "ids": [ids], "ends": pa.array([ends], pa.list_(pa.int64())), "text": [deflate(raw, STORED_LEVEL)]})

        for batch in batches:
            for i, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                ids.append(i.as_py())
                texts.append(text.as_py() or b"")
                size += len(texts[-1])
                if size >= block_bytes:
                    yield flush()
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield flush()

    return docs.mapInArrow(read, "block long, ids array<long>, ends array<long>, text binary")


class Block:
    """One block's bytes, and the hashes of all its strings of a length."""

    def __init__(self, batch: pa.RecordBatch, row: int, hasher: Hasher):
        self.number = batch.column("block")[row].as_py()
        self.ids = np.array([NULL_ID if i is None else i for i in batch.column("ids")[row].as_py()], np.int64)
        self.ends = np.array(batch.column("ends")[row].as_py(), np.int64)
        self.begins = np.concatenate([[0], self.ends[:-1]])
        size = int(self.ends[-1])
        self.data = np.frombuffer(pa.decompress(batch.column("text")[row].as_py(), size, "zstd", asbytes=True) if size else b"", np.uint8)
        self.hasher = hasher

    def segments(self, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, number of strings, fingerprint) of the runs of strings with one fingerprint.

        It comes from the least hash of the short grams inside a string: equal strings have
        equal fingerprints, and neighbours mostly share theirs.  A least hash starts with
        small bits, so its last 32 serve, which are spread evenly.
        """
        self.prefix = self.hasher.prefix(_BYTE[self.data])
        count = len(self.data) - length + 1
        if count < 1:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
        least = np.empty(count, np.uint64)
        for first in range(0, count, CHUNK):  # small enough for the processor's cache
            places = np.arange(first, min(first + CHUNK, count) + length - gram)
            part = self.hasher.stretches(self.prefix, places, places + gram)
            width, span = 1, length - gram + 1
            while width < span:
                step = min(width, span - width)
                part = np.minimum(part[:-step], part[step:])
                width += step
            least[first : first + len(part)] = part
        inside = np.ones(len(least), bool)
        for end in self.ends[:-1]:  # strings that would cross into the next document
            inside[max(end - length + 1, 0) : end] = False
        begin = np.flatnonzero((inside[1:] != inside[:-1]) | (least[1:] != least[:-1])) + 1
        begin = np.concatenate([[0], begin])
        size, kept = np.diff(np.append(begin, len(least))), inside[begin]
        return begin[kept], size[kept], least[begin[kept]].astype(np.uint32)


def _each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    hasher = Hasher()
    for batch in batches:
        for row in range(batch.num_rows):
            yield Block(batch, row, hasher)


def _repeated_fingerprints(blocks: DataFrame, length: int, gram: int) -> np.ndarray:
    """A bitmap of 32 MB of the fingerprints that two documents or more have."""
    share = (1 << 32) // PARTS

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _each_block(batches):
            begin, _, mark = block.segments(length, gram)
            doc = np.searchsorted(block.ends, begin, "right")
            pair = np.unique(mark.astype(np.uint64) << np.uint64(32) | doc.astype(np.uint64))
            value, count = np.unique((pair >> np.uint64(32)).astype(np.uint32), return_counts=True)
            cuts = np.searchsorted(value, np.arange(PARTS + 1) * share)
            twice = [pack(value[a:b][count[a:b] > 1]) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_pydict({"part": range(PARTS), "once": [pack(value[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], "twice": twice})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part, once, twice in zip(*(c.to_pylist() for c in batch.columns)):
                if part not in seen:
                    seen[part] = np.zeros(share, bool), np.zeros(share >> FOLD, bool)
                one, more = seen[part]
                value = unpack(once, np.uint32) - np.uint32(part * share)
                more[value[one[value]] >> FOLD] = True
                one[value] = True
                more[(unpack(twice, np.uint32) - np.uint32(part * share)) >> FOLD] = True
        for part, (_, more) in seen.items():
            yield pa.RecordBatch.from_pydict({"part": [part], "bits": [np.packbits(more, bitorder="little").tobytes()]})

    sent = blocks.mapInArrow(read, "part long, once binary, twice binary").repartition(64, "part")
    bits = np.zeros((1 << (32 - FOLD)) // 8, np.uint8)
    width = len(bits) // PARTS
    for r in sent.mapInArrow(merge, "part long, bits binary").toLocalIterator():
        bits[r["part"] * width : (r["part"] + 1) * width] = np.frombuffer(r["bits"], np.uint8)
    return bits


SENT = "range long, block long, id binary, begin binary, count binary, text binary"
COPIES = "block long, begin binary, count binary"


def _places(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Every place of runs of neighbours."""
    return np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())


def _joined(begin: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs in order, with those that follow on from each other made one."""
    new = np.flatnonzero(np.diff(begin, prepend=-1) != np.concatenate([[-1], count[:-1]]))
    return begin[new], np.add.reduceat(count, new)


def _marked(size: int, runs: list[dict] | None, length: int) -> np.ndarray:
    """Which of ``size`` bytes the strings of the given runs cover."""
    change = np.zeros(size + 1, np.int32)
    for run in runs or []:
        begin, count = unpack(run["begin"]), unpack(run["count"])
        np.add.at(change, begin, 1)
        np.add.at(change, begin + count + length - 1, -1)
    return np.cumsum(change[:-1]) > 0


def _pieces(items: np.ndarray, weight: np.ndarray, limit: int) -> list[np.ndarray]:
    """The items in order, cut where their summed weight passes a multiple of ``limit``."""
    return np.split(items, np.flatnonzero(np.diff(np.cumsum(weight) // limit)) + 1) if len(items) else []


def _equal_bytes(data: np.ndarray, one: np.ndarray, two: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the stretches of ``size`` bytes from each ``one`` and each ``two`` on are equal."""
    equal = np.ones(len(one), bool)
    for part in _pieces(np.arange(len(one)), size, CHUNK):
        differ = data[_places(one[part], size[part])] != data[_places(two[part], size[part])]
        equal[part] = ~np.logical_or.reduceat(differ, np.cumsum(size[part]) - size[part])
    return equal


def _whole_copies(data: np.ndarray, at: np.ndarray, size: np.ndarray, value: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which segments equal one with a smaller id; ``value`` is a hash that finds candidates."""
    order = np.lexsort((ids, value))
    first = np.diff(value[order], prepend=~value[order[:1]]) != 0
    least = order[np.flatnonzero(first)][np.cumsum(first) - 1]
    maybe = np.flatnonzero((ids[order] > ids[least]) & (size[order] == size[least]))
    order, least = order[maybe], least[maybe]
    copy = np.zeros(len(at), bool)
    copy[order] = _equal_bytes(data, at[order], at[least], size[order])
    return copy


def _copied_strings(data: np.ndarray, at: np.ndarray, count: np.ndarray, ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(segment, place in it) of each string that also stands in a segment with a smaller id."""
    place, owner = _places(at, count), np.repeat(np.arange(len(at)), count)
    order, string = sort_suffixes(data, place, length)
    mine = ids[owner[order]]
    least = np.minimum.reduceat(mine, np.flatnonzero(np.diff(string, prepend=-1)))[string]
    copy = np.sort(order[mine > least])
    return owner[copy], place[copy] - at[owner[copy]]


def _meet(table: pa.Table, length: int, gram: int) -> pa.Table:
    """Runs of copied strings, by block, among all segments of one range of fingerprints."""
    if table.column("range")[0].as_py() < 0:
        return table.select(["block", "begin", "count"])
    ids, begin, count = ([unpack(x) for x in table.column(name).to_pylist()] for name in ("id", "begin", "count"))
    row = np.repeat(np.arange(len(table)), [len(c) for c in count])
    hasher, texts, values, marks = Hasher(), [], [], []
    for packed, n in zip(table.column("text"), count):
        end = np.cumsum(n + length - 1)
        texts.append(np.frombuffer(pa.decompress(packed.as_buffer(), int(end[-1]), "zstd"), np.uint8))
        prefix, first = hasher.prefix(_BYTE[texts[-1]]), end - n - length + 1
        values.append(hasher.stretches(prefix, first, end))
        least = np.full(len(n), 2**64 - 1, np.uint64)
        for place in range(length - gram + 1):  # the fingerprint again, cheaper than sending it
            least = np.minimum(least, hasher.stretches(prefix, first + place, first + place + gram))
        marks.append(least.astype(np.uint32))
    data, value, mark, ids, begin, count = (np.concatenate(x) for x in (texts, values, marks, ids, begin, count))
    del texts, values, marks
    size = count + length - 1
    at = np.cumsum(size) - size
    copy = _whole_copies(data, at, size, value, ids)
    found = [(row[copy], begin[copy], count[copy])]

    # Segments of several documents that share a fingerprint but differ somewhere.
    rest = np.flatnonzero(~copy)
    rest = rest[np.argsort(mark[rest], kind="stable")]
    start = np.flatnonzero(np.diff(mark[rest].astype(np.int64), prepend=-1))
    many = np.diff(np.append(start, len(rest)))
    several = np.minimum.reduceat(ids[rest], start) < np.maximum.reduceat(ids[rest], start)
    strings = np.add.reduceat(count[rest], start)[several]
    for piece in _pieces(np.flatnonzero(several), strings, SORTED_STRINGS):
        part = rest[_places(start[piece], many[piece])]
        owner, place = _copied_strings(data, at[part], count[part], ids[part], length)
        owner = part[owner]
        new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 1))
        found.append((row[owner[new]], begin[owner[new]] + place[new], np.diff(np.append(new, len(owner)))))

    row, begin, count = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((begin, row))
    parts = np.split(order, np.flatnonzero(np.diff(row[order])) + 1) if len(order) else []
    blocks = table.column("block").to_pylist()
    columns = [[blocks[row[p[0]]] for p in parts], [pack(begin[p]) for p in parts], [pack(count[p]) for p in parts]]
    return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.binary(), pa.binary()))], names=["block", "begin", "count"])


def remove_repeated_strings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, gram: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """(``id_col``, n_bytes, n_removed, n_spans, kept) for every document.

    Removes each byte covered by a string of ``length`` bytes that also starts in a
    document with a smaller id, judged on the texts as given; ``kept`` holds the other
    bytes.  Matches never cross documents, and texts shorter than ``length`` stay whole.
    A null text is empty; null ids count as the largest; rows with the same id do not
    remove from each other.  An empty table gives no rows, and other columns
    are left out.  ``length`` is at least 32 and above ``gram``.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    blocks = cut_lineage(_blocks(texts, block_bytes), "text-blocks")
    ranges = 1 << max(blocks.count() // 2, 63).bit_length()
    bits = docs.sparkSession.sparkContext.broadcast(_repeated_fingerprints(blocks, length, gram))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _each_block(batches):
            begin, count, mark = block.segments(length, gram)
            slot = mark >> np.uint32(FOLD)
            hit = (bits.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
            begin, count, mark = begin[hit], count[hit], mark[hit]
            if not len(begin):
                continue
            size = count + length - 1
            ids = block.ids[np.searchsorted(block.ends, begin, "right")]
            # Copies within the block are settled here and go along as a message to nobody.
            copy = _whole_copies(block.data, begin, size, block.hasher.stretches(block.prefix, begin, begin + size), ids)
            to = np.where(copy, -1 - block.number, (mark >> np.uint32(33 - ranges.bit_length())).astype(np.int64))
            order = np.argsort(to, kind="stable")
            for p in np.split(order, np.flatnonzero(np.diff(to[order])) + 1):
                sent = {"range": [to[p[0]]], "block": [block.number]}
                if to[p[0]] < 0:
                    runs = _joined(begin[p], count[p])
                else:
                    runs = begin[p], count[p]
                    text = deflate(block.data[_places(begin[p], size[p])].tobytes(), SENT_LEVEL)
                    sent |= {"id": [pack(ids[p])], "text": [text]}
                sent |= {"begin": [pack(runs[0])], "count": [pack(runs[1])]}
                yield pa.RecordBatch.from_arrays([pa.array(sent.get(f.name, [None]), f.type) for f in schema], schema=schema)

    schema = pa.schema([("range", pa.int64()), ("block", pa.int64()), *((c, pa.binary()) for c in ("id", "begin", "count", "text"))])
    met = blocks.mapInArrow(segments, SENT).groupBy("range").applyInArrow(lambda table: _meet(table, length, gram), COPIES)
    copies = met.groupBy("block").agg(F.collect_list(F.struct("begin", "count")).alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block(batch, row, Hasher())
                gone = _marked(len(block.data), batch.column("runs")[row].as_py(), length)
                spans = np.flatnonzero(gone & ~np.concatenate([[False], gone[:-1]]))
                # A removed run that goes on into the next document is one in each.
                edge = block.begins[(block.ends > block.begins) & (block.begins > 0)]
                spans = np.sort(np.concatenate([spans, edge[gone[edge] & gone[edge - 1]]]))
                total = np.concatenate([[0], np.cumsum(gone)])
                kept = [block.data[a:b][~gone[a:b]].tobytes() for a, b in zip(block.begins, block.ends)]
                ids = pa.array([None if i == NULL_ID else i for i in block.ids.tolist()], pa.int64())
                out = [block.ends - block.begins, total[block.ends] - total[block.begins], np.searchsorted(spans, block.ends) - np.searchsorted(spans, block.begins)]
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, out), pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    done = blocks.join(copies, "block", "left").mapInArrow(remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return done.withColumnRenamed("id", id_col)


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once strings of 50 bytes from earlier documents are gone."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    done = remove_repeated_strings(docs)
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

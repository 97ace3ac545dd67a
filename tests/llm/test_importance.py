"""Importance resampling against plain Python on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from payrecon.llm.importance import resample

DRAW = random.Random(5)
WORDS = [f"w{i}" for i in range(40)] + ["É", "año", "x1"]
# Made-up texts: random ones, copies, nulls, blanks, signs between words, one long word and a long text.
TEXTS = [" ".join(DRAW.choices(WORDS, k=DRAW.randint(1, 60))) for _ in range(60)]
TEXTS += [TEXTS[0]] * 40 + [None, "", " -- ", "A-b_C.d" * 9, "z" * 9000, "Ünï Code " * 900]
TARGET = ["W1 w2, w3 año", "w1 W2 w9 " * 8, None]


def buckets(text, longest, size):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % size for r in runs]


def plain(rows, target, percent, least, longest, size):
    s, t = (Counter(b for text in texts for b in buckets(text, longest, size)[1]) for texts in ([x for _, x in rows], target))
    big_s, big_t = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (big_s + size) / ((s[b] + 1) * (big_t + size)))) for b in range(size)]
    out, able = {}, []
    for i, text in rows:
        words, found = buckets(text, longest, size)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(found), weight, score, None]
        if words >= least:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[: percent * len(able) // 100], 1):
        out[i][3] = rank
    return out


@pytest.mark.parametrize("longest,head_words", [(1, 50_000), (1, 10), (3, 30)])
def test_scores_and_ranks_match_plain_python(spark, longest, head_words):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id long, text string, score string").repartition(3)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = resample(docs, target, percent=30, min_words=5, longest=longest, buckets=500, head_words=head_words).collect()
    assert {r["doc_id"]: list(r[1:]) for r in got} == plain(rows, TARGET, 30, 5, longest, 500)


def test_empty_tables_and_missing_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    rows = spark.createDataFrame([(None, "a b c"), (1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    assert resample(none, rows).count() == 0
    got = resample(rows, none, percent=100, min_words=2).collect()
    assert sorted((r["doc_id"] or 0, r["rank"] or 0) for r in got) == [(0, 0), (1, 1), (1, 2), (2, 0)]

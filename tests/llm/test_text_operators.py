"""Text operators on small made-up rows, against plain Python or an exact round trip."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payrecon.llm import bpe, chat, decontamination, langid, ngram_join, pii, sharding, substrings, token_files

# Made-up texts: nulls, blanks, copies, near copies, one long word and control strings.
LONG = " ".join(f"word{i % 97}x{i % 89}" for i in range(3000))
BASE = " ".join(f"term{i}" for i in range(60))
TEXTS = [None, "", "  \n ", "One", "one", BASE, BASE, BASE.replace("term30", "other"), BASE[::-1], "a" * 20000, LONG, LONG + " end", "é　ü<|endoftext|> x  y"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_shards_are_even_and_gapless(spark, docs):
    rows = sharding.shard_by_size(docs, shards=4).collect()
    assert len(rows) == len(TEXTS)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    for r in rows:
        data = (TEXTS[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
    equal = spark.createDataFrame([(1, "same")] * 4000, "doc_id long, text string")
    counts = [r["count"] for r in sharding.shard_by_size(equal, shards=4).groupBy("shard").count().collect()]
    assert sorted(counts) == [1000] * 4
    assert sharding.shard_by_size(equal.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_like_whole_texts(name):
    model = bpe.read_tokenizer(None, name)
    plain = Tokenizer.from_str(model)
    table = bpe.WordTable(model, words=bpe.WORDS if name.startswith("byte") else token_files.BARE_WORDS)
    for text in [t or "" for t in TEXTS] + ["a  b\n\n c", " it's\t\x85x", "x\x1cy ́z", "É́! #'s %%'%s ²½x <|endoftext|>y <|EndOfText|> K ÀÉ×÷ 9a!9 3's"]:
        assert np.frombuffer(table.encode(text), np.int32).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_tokens_decode_to_the_text(docs):
    model = bpe.read_tokenizer(None, "byte_bpe_50k.json")
    back = by_id(bpe.decode_documents(bpe.encode_documents(docs, model), model))
    assert {i: r["text"] for i, r in back.items()} == {i: t or "" for i, t in enumerate(TEXTS)}


def test_token_files_read_back(spark, docs, scratch):
    model = bpe.read_tokenizer(None, "word_bpe_49k.json")
    token_files.write_token_files(docs, f"{scratch}/tokens", model, segment_tokens=2000)
    back, start = by_id(token_files.read_token_files(spark, f"{scratch}/tokens")), 0
    for i, text in enumerate(TEXTS):
        ids = Tokenizer.from_str(model).encode(text or "", add_special_tokens=False).ids + [1]
        assert tuple(back[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)


def test_wavelet_matrix_searches_in_place():
    values = np.random.default_rng(1).integers(0, 50, 1001).astype(np.uint16)
    matrix = token_files.WaveletMatrix.from_bytes(token_files.WaveletMatrix.build(values, 6).to_bytes(), len(values))
    assert (matrix.values() == values).all() and (matrix.access(np.arange(1001)) == values).all()
    for v in range(70):
        assert matrix.count(v) == (values == v).sum()
        assert (matrix.occurrences(v) == np.flatnonzero(values == v)).all()


def test_personal_data_is_found_and_masked(spark):
    # Invented addresses and numbers; the card and account numbers are published test values.
    text = "é mail a@b.co_x@c.de, card 4111 1111 1111 1111, ip 10.0.0.256 10.0.0.1 call +1 (555) 010-9999, iban GB82 WEST 1234 5698 7654 32"
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "9" * 50000)], "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], text[s["start"] : s["end"]]) for s in r["pii"]] for r in pii.find_pii(rows).collect()}
    assert found[1] == [
        ("email", "a@b.co"), ("email", "_x@c.de"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert found[2] == found[3] == found[4] == []
    masked = {r["doc_id"]: r["text"] for r in pii.redact_pii(rows).collect()}
    assert masked[1] == "é mail [EMAIL][EMAIL], card [CARD], ip 10.0.0.256 [IP] call [PHONE], iban [IBAN]" and masked[2] is None


def test_account_numbers_end_where_their_country_says(spark):
    # Published example numbers, with made-up words and figures right behind them.
    spain, britain, norway = "ES91 2100 0418 4502 0005 1332", "GB82 WEST 1234 5698 7654 32", "NO9386011117947"
    text = f"{spain} 2024, {spain} {britain} EUR 5, {norway} PAID {spain.replace(' ', '')} {norway}"
    found = pii.find_pii(spark.createDataFrame([(text,)], "text string")).first()["pii"]
    assert [text[s["start"] : s["end"]] for s in found if s["kind"] == "iban"] == [spain, spain, britain, norway, spain.replace(" ", ""), norway]


def test_chat_layouts_become_turns_and_read_back(spark):
    odd = r"</turn> \l <turn user> \\b"  # control strings of the template, made up
    records = [
        '{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}]}',
        '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]}',
        '{"instruction": "hi", "input": "", "output": "yo"}',
        '{"unknown": 1}',
        None,
    ]
    rows = spark.createDataFrame([(r,) for r in records], "json string").select(F.parse_json("json").alias("record"))
    turns = [r["turns"] and [tuple(t) for t in r["turns"]] for r in chat.canonical_turns(rows).select("turns").collect()]
    assert turns == [[("user", "hi"), ("assistant", "yo")]] * 3 + [None] * 2
    given = [(1, 1, "assistant", odd), (1, 0, "us>er", odd), (2, 0, None, None)]
    done = {r["conv_id"]: r for r in chat.format_conversations(spark.createDataFrame(given, "conv_id long, turn long, role string, text string")).collect()}
    assert done[1]["turns_sha256"] == hashlib.sha256(f"us>er\n{odd}\nassistant\n{odd}\n".encode()).hexdigest()
    assert done[1]["loss_sha256"] == hashlib.sha256(odd.encode()).hexdigest() and done[2]["n_turns"] == 1


def test_similar_texts_share_a_component(spark, docs):
    got = {i: (r["n_shingles"], r["component_id"]) for i, r in by_id(ngram_join.jaccard_components(docs)).items()}
    sets = []
    for t in TEXTS:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append(set(zip(*(w[k:] for k in range(5)))) if len(w) >= 5 else {tuple(w)} - {()})
    for i, s in enumerate(sets):
        like = [j for j, o in enumerate(sets) if s and o and 100 * len(s & o) >= 75 * len(s | o)]
        assert got[i] == (len(s), min(like, default=i))
    spread = {i: (r["n_shingles"], r["component_id"]) for i, r in by_id(ngram_join.jaccard_components(docs, hot=0)).items()}
    assert spread == got
    assert ngram_join.jaccard_components(docs.limit(0)).count() == 0


def test_repeated_strings_go_from_later_documents(docs):
    seen, got = set(), by_id(substrings.remove_repeated_strings(docs, block_bytes=30_000))
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        own, gone = {data[p : p + 50] for p in range(len(data) - 49)}, bytearray(len(data))
        for p in range(len(data) - 49):
            if data[p : p + 50] in seen:
                gone[p : p + 50] = b"\1" * 50
        seen |= own
        assert bytes(got[i]["kept"]) == bytes(b for b, g in zip(data, gone) if not g)
        assert got[i]["n_spans"] == len(re.findall(b"\1+", bytes(gone)))


def test_edited_benchmark_passages_are_found(spark):
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(5000)]  # made-up words
    items = [" ".join(rng.choice(words, 30)) for _ in range(20)]
    edited = [" ".join("changed" if k % 9 == 4 else w for k, w in enumerate(t.split())) for t in items]
    filler = lambda: " ".join(rng.choice(words, 80))
    rows = [(i, f"{filler()} {t.upper()}. {filler()}") for i, t in enumerate(items + edited)] + [(100 + i, filler()) for i in range(50)] + [(900, None), (901, "")]
    bench = spark.createDataFrame([*enumerate(items), (50, None), (51, "too short")], "item_id long, text string")
    found = decontamination.benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i % 20) for i in range(40)}


@pytest.mark.parametrize("every", [3, 4])
def test_densely_edited_passages_are_found(spark, every):
    rng = np.random.default_rng(7)
    words = [f"w{i}" for i in range(3000)]  # made-up words
    items = [" ".join(rng.choice(words, 40, replace=False)) for _ in range(10)]
    filler = lambda: " ".join(rng.choice(words, 60))
    copies = [" ".join("changed" if k % every == every - 1 else w for k, w in enumerate(t.split())) for t in items]
    rows = [(i, f"{filler()} {c} {filler()}") for i, c in enumerate(copies)]
    docs, bench = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = decontamination.benchmark_passages(docs, bench).collect()
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in found} == {(i, i, 60) for i in range(10)}


def test_stock_phrase_of_a_short_item_is_no_copy(spark):
    # Made-up questions of 12 and 15 words.
    short = "which of the following is the capital town of peru since 1821"
    longer = "which of the following is the largest moon that orbits a planet beyond the belt"
    texts = [f"we asked which of the following is the best way to {w}" for w in ("cook rice", "paint a door")] + [f"so {short} they asked", f"so {longer.replace('moon', 'body')} then"]
    bench = spark.createDataFrame([(0, short), (1, longer)], "item_id long, text string")
    found = decontamination.benchmark_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(2, 0), (3, 1)}


def test_rare_languages_are_learned(spark):
    # Made-up labels: one row of its own language among many.
    rows = [(i, f"common words {i}", "aa") for i in range(3000)] + [(3000, "seldom seen", "bb")]
    model = langid.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_rows=50)
    assert model.languages == ["aa", "bb"]


def test_language_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = langid.train_language_model(docs.where(~langid.held_out(F.col("doc_id"))))
    right = docs.where(langid.held_out(F.col("doc_id"))).select((langid.predicted_language(F.col("text"), model)["lang"] == F.col("lang")).cast("int").alias("ok"))
    assert right.agg(F.avg("ok")).first()[0] > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("123 !",)], "text string").select(langid.predicted_language(F.col("text"), model)["lang"])
    assert {r[0] for r in odd.collect()} == {"und"}

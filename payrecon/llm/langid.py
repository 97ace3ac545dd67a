"""Language identification by a small convolutional network over bytes.

Filters of two widths run over the bytes of a text; each fixed-length window keeps every
filter's strongest response, and a softmax layer turns those into languages.  Bytes fall
into 64 classes, so a filter's response at a place is a sum of looked-up values for
pairs of classes, and no multiplication is needed to apply the filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 4)
FILTERS = 16


def _byte_classes() -> np.ndarray:
    """Letters by themselves ignoring case, blanks, digits, other ASCII, and 35 classes above."""
    kind = np.full(256, 28, np.int32)
    for b in range(256):
        if chr(b).isascii() and chr(b).isalpha():
            kind[b] = ord(chr(b).lower()) - 96
        elif b in b" \t\r\n\f\v":
            kind[b] = 0
        elif 48 <= b < 58:
            kind[b] = 27
        elif b >= 0xC0:
            kind[b] = 29 + b % 3
        elif b >= 0x80:
            kind[b] = 32 + b % 32
    return kind


CLASSES = _byte_classes()


@dataclass
class LanguageModel:
    languages: list[str]
    filters: dict[int, np.ndarray]  # width -> (width, 64, FILTERS)
    dense: np.ndarray  # (2 * FILTERS + 1, languages); the last row is the bias

    def pair_tables(self) -> dict[int, np.ndarray]:
        """Each filter's response to a pair of classes, for each pair of its places."""
        return {w: np.stack([(f[k][:, None] + f[k + 1][None]).reshape(4096, -1) for k in range(0, w, 2)]) for w, f in self.filters.items()}

    def windows(self, data: np.ndarray, starts: np.ndarray, tables: dict[int, np.ndarray]) -> np.ndarray:
        """Language probabilities of the windows that begin at ``starts``; the data end in 4 blanks."""
        kind = CLASSES[data]
        pairs = kind[:-1] * 64 + kind[1:]
        n = len(data) - 4
        pooled = []
        for width, table in tables.items():
            response = table[0][pairs[:n]]
            for k in range(1, width // 2):
                response += table[k][pairs[2 * k : n + 2 * k]]
            pooled.append(np.maximum.reduceat(response, starts, axis=0))
        logits = np.maximum(np.concatenate(pooled, axis=1), 0) @ self.dense[:-1] + self.dense[-1]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def texts(self, texts: list[bytes], tables: dict[int, np.ndarray]) -> np.ndarray:
        """Language probabilities of whole texts: the mean over all windows by length."""
        out = np.zeros((len(texts), len(self.languages)), np.float64)
        step = 2048 * WINDOW
        parts: list[tuple[int, bytes]] = []
        size = 0

        def flush() -> None:
            ends = np.cumsum([len(p) + 4 for _, p in parts])
            begins = ends - [len(p) + 4 for _, p in parts]
            starts = np.concatenate([np.arange(a, max(b - 4, a + 1), WINDOW) for a, b in zip(begins, ends)])
            owner = np.repeat([i for i, _ in parts], [max(-(-len(p) // WINDOW), 1) for _, p in parts])
            length = np.diff(np.append(starts, ends[-1]))
            data = np.frombuffer(b"".join([*(p + b"    " for _, p in parts), b"    "]), np.uint8)
            np.add.at(out, owner, self.windows(data, starts, tables) * length[:, None])

        for i, text in enumerate(texts):
            for at in range(0, max(len(text), 1), step):
                parts.append((i, text[at : at + step]))
                size += len(parts[-1][1])
                if size >= step:
                    flush()
                    parts, size = [], 0
        if parts:
            flush()
        return out / np.maximum(out.sum(axis=1, keepdims=True), 1e-300)


def fit(texts: list[bytes], labels: list[str], steps: int = 500, batch: int = 96, rate: float = 0.02, seed: int = 5) -> LanguageModel:
    """Train on random windows of the labelled texts, short ones included, with Adam."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    groups = [np.flatnonzero(target == k) for k in range(len(languages))]
    kinds = [CLASSES[np.frombuffer(t + b"    ", np.uint8)] for t in texts]
    shapes = [*((w, 64, FILTERS) for w in WIDTHS), (len(WIDTHS) * FILTERS + 1, len(languages))]
    model = [rng.normal(0, 0.3, s).astype(np.float32) for s in shapes]
    mean, square = [np.zeros_like(p) for p in model], [np.zeros_like(p) for p in model]
    for step in range(1, steps + 1):
        label = rng.integers(0, len(languages), batch)
        x = np.zeros((batch, WINDOW), np.int32)
        for row, k in enumerate(label):
            text = kinds[rng.choice(groups[k])]
            size = int(rng.choice([16, 48, WINDOW]))
            at = rng.integers(0, max(len(text) - size, 0) + 1)
            x[row, : len(text[at : at + size])] = text[at : at + size]
        pooled, best = [], []
        for width, f in zip(WIDTHS, model):
            n = WINDOW - width + 1
            response = sum(f[k][x[:, k : n + k]] for k in range(width))
            best.append(response.argmax(axis=1))
            pooled.append(np.take_along_axis(response, best[-1][:, None], axis=1)[:, 0])
        hidden = np.concatenate([np.maximum(np.concatenate(pooled, axis=1), 0), np.ones((batch, 1), np.float32)], axis=1)
        logits = hidden @ model[-1]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        slope = odds / odds.sum(axis=1, keepdims=True)
        slope[np.arange(batch), label] -= 1
        slope /= batch
        back = (slope @ model[-1][:-1].T) * (hidden[:, :-1] > 0)
        gradients = []
        for i, width in enumerate(WIDTHS):
            g = np.zeros_like(model[i])
            for k in range(width):
                seen = np.take_along_axis(x, best[i] + k, axis=1)
                np.add.at(g[k], (seen, np.arange(FILTERS)[None]), back[:, i * FILTERS : (i + 1) * FILTERS])
            gradients.append(g)
        gradients.append(hidden.T @ slope)
        for p, g, m, s in zip(model, gradients, mean, square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return LanguageModel(languages, dict(zip(WIDTHS, model)), model[-1])


def train_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_rows: int = 4000, sample_chars: int = 1000) -> LanguageModel | None:
    """Fit on a bounded sample of the labelled rows; None when there are none.

    At most ``sample_rows`` documents are drawn by a hash of their id, in turn from each
    language, so that rare ones are learned too.  Each gives a stretch of ``sample_chars``
    characters from a place that the hash decides.
    """
    draw = F.xxhash64(F.col(id_col), F.lit(3))
    start = F.pmod(draw, F.greatest(F.length(text_col) - sample_chars, F.lit(1))) + 1
    texts = (
        labelled.where(F.col(lang_col).isNotNull() & has_language(F.col(text_col)))
        .select(draw.alias("draw"), F.col(text_col).substr(start.cast("int"), F.lit(sample_chars)).alias("text"), F.col(lang_col).alias("lang"))
    )
    # About ``sample_rows`` of each language are ranked, however many there are.
    sizes = texts.groupBy("lang").agg(F.count("*").alias("n"))
    chance = F.pmod(F.xxhash64("draw", "text"), F.lit(1 << 40)) / (1 << 40)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    ranked = texts.join(F.broadcast(sizes), "lang").where(chance * F.col("n") < sample_rows).withColumn("place", place)
    rows = ranked.where(F.col("place") <= sample_rows).orderBy("place", "draw", "lang", "text").limit(sample_rows).collect()
    return fit([r["text"].encode() for r in rows], [r["lang"] for r in rows]) if rows else None


def has_language(text: Column) -> Column:
    """Whether a text has a letter; without one it is in no language."""
    return text.rlike(r"\p{L}")


def predicted_language(text: Column, model: LanguageModel | None) -> Column:
    """A struct (lang, score) for each whole text.

    ``und`` with score 0 where the text is null or has no letter, or no language was
    learned; otherwise the likeliest language and its share of the text.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = model.pair_tables()
        names = np.array(model.languages, object)
        for batch in batches:
            chances = model.texts([t or b"" for t in batch.cast(pa.binary()).to_pylist()], tables)
            best = chances.argmax(axis=1)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(chances.max(axis=1))], ["lang", "score"])

    return F.when(has_language(text), predict(text)).otherwise(unknown)


def held_out(doc_id: Column) -> Column:
    """Documents kept from training, to measure accuracy: a third, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predicted_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))

"""Personal data in text: patterns propose spans, checksums confirm, context scores.

Everything is built from native column functions.  Each pattern runs twice over the
text, once to list its matches and once to list the gaps between them; the running
sum of their lengths gives the positions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    A match may begin only where a run of ``head`` characters begins, or right after
    the previous match; that keeps long runs linear and changes no match.  ``hint`` is
    a cheap pattern that every text with a match contains.
    """

    name: str
    hint: str
    pattern: str
    check: str | None
    context: str
    base_score: float


def _from_run(head: str, pattern: str) -> str:
    return rf"(?:(?<!{head})|\G){pattern}"


# The length of an account number by its country code.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}


def _iban() -> str:
    """Account numbers as long as their country prescribes, so that text right behind is left out; else of any length."""
    rest = lambda n: rf"(?: ?[A-Z0-9]{{4}}){{{n // 4}}}" + (rf" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
    known = [rf"(?:{codes})[0-9]{{2}}{rest(size - 4)}\b" for size, codes in IBAN_COUNTRIES.items()]
    other = r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})"


KINDS = (
    Kind("email", "@[A-Za-z0-9]|@-", _from_run(r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"), None, "mail|contact|write to|correo", 0.9),
    Kind("ip", r"[0-9]\.[0-9]", _from_run(r"[0-9]", r"[0-9]++(?:\.[0-9]++){3}"), "ip", r"\bip\b|address|host|server", 0.6),
    Kind("card", r"[0-9](?:[ -]?[0-9]){12}", r"[0-9](?:[ -]?[0-9])++", "luhn", "card|visa|credit|tarjeta|karte", 0.8),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", "phone", "phone|call|tel|mobile", 0.6),
    Kind("iban", r"[A-Z]{2}[0-9]{2}", _iban(), "mod97", "iban|account|konto|cuenta|bank", 0.8),
)
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
# Matches are summed up in blocks, so that texts with very many stay cheap to append to.
BLOCK = 256
BASE_KINDS = ("email", "ip", "card", "phone")


def _digit_sum(digits: Column, weigh) -> Column:
    """Sum of ``weigh(digit, place)`` over a digit string, places counted from its end."""
    each = F.split(F.reverse(digits), "")
    terms = F.transform(F.filter(each, lambda d: d != ""), lambda d, i: weigh(d.cast("int"), i))
    return F.aggregate(terms, F.lit(0), lambda a, d: a + d)


def _valid(kind: Kind, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind.check == "luhn":
        doubled = lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))
        return F.when(F.length(digits).between(13, 19), _digit_sum(digits, doubled) % 10 == 0).otherwise(False)
    if kind.check == "ip":
        # A part is at most 255, whatever its leading zeros.
        return F.forall(F.split(found, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind.check == "phone":
        return F.length(digits).between(9, 15)
    if kind.check == "mod97":
        flat = F.replace(found, F.lit(" "), F.lit(""))
        moved = F.concat(F.substring(flat, 5, 40), F.substring(flat, 1, 4))
        value = lambda c: F.when(c.rlike("[0-9]"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
        letters = F.filter(F.split(moved, ""), lambda c: c != "")
        rest = F.aggregate(letters, F.lit(0), lambda a, c: (a * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97)
        return F.length(flat).between(15, 34) & (rest == 1)
    return F.lit(True)


def _spans_of(kind: Kind, text: Column, window: int) -> Column:
    """Array of (kind, start, end, score) of one kind, by start."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.split(text, kind.pattern, -1)
    step = F.transform(found, lambda m, i: F.struct(m.alias("m"), F.get(gaps, i).alias("gap")))
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(step) - 1) / BLOCK).cast("int")), lambda b: F.slice(step, b * BLOCK + 1, F.lit(BLOCK)))
    none = F.expr(f"cast(array() as {SPANS})")

    def add(state: Column, s: Column) -> Column:
        start = state["at"] + F.length(s["gap"])
        end = start + F.length(s["m"])
        near = F.lower(F.right(s["gap"], F.lit(window)))
        score = F.lit(kind.base_score) + F.when(near.rlike(kind.context), 0.1).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
        spans = F.when(_valid(kind, s["m"]), F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        done = F.aggregate(block, F.struct(state["at"].alias("at"), none.alias("spans")), add)
        return F.struct(done["at"].alias("at"), F.array_append(state["blocks"], done["spans"]).alias("blocks"))

    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<{SPANS}>)").alias("blocks"))
    return F.when(F.size(found) > 0, F.aggregate(blocks, start, add_block, lambda s: F.flatten(s["blocks"]))).otherwise(none)


def find_pii(docs: DataFrame, text_col: str = "text", out_col: str = "pii", window: int = 40, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add ``out_col``: the personal data of each whole text.

    An array of (kind, start, end, score), kinds in the order given, then by start;
    positions count code points and ends are exclusive.  Matches of one kind never
    overlap; a match that fails its checksum is dropped.  The score rises when one of
    the kind's context words stands within ``window`` characters before the span.
    A null or empty text gives an empty array; other columns pass through.
    """
    none = F.expr(f"cast(array() as {SPANS})")
    text = F.coalesce(F.col(text_col), F.lit(""))
    every = [F.when(text.rlike(k.hint), _spans_of(k, text, window)).otherwise(none) for k in kinds]
    return docs.withColumn(out_col, F.concat(*every))


def redact_pii(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each stretch of personal data in ``text_col`` by its kind in brackets.

    Overlapping spans become one stretch, named by the span that starts first.  Null
    texts stay null and texts without personal data stay as they are.
    """
    text = F.col(text_col)
    spans = "pii_spans"
    while spans in docs.columns:
        spans += "_"
    found = find_pii(docs, text_col, spans)
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("out"))

    def step(state: Column, s: Column) -> Column:
        fresh = F.concat(
            state["out"],
            F.array(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))),
        )
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(s["start"] >= state["at"], fresh).otherwise(state["out"]).alias("out"))

    clean = F.aggregate(ordered, begin, step, lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return found.withColumn(text_col, F.when(F.size(spans) > 0, clean).otherwise(text)).drop(spans)


def document_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans and a digest of the base kinds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_pii(docs).select("doc_id", "pii")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("pii", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("pii")).alias("spans"))

"""Chat records of many layouts, converted to turns and written in one template.

A record is a VARIANT value.  The nested field paths of each record are hashed, and the
hash selects the declared mapping that turns its layout into canonical (role, text)
turns.  The template marks every turn as ``<turn ROLE>TEXT</turn>`` and a line feed; its
control strings are escaped inside roles and texts, so reading back is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """A record layout: its field paths as ``schema_of_variant`` nests them, without
    scalar types, and how to read turns from it.

    ``path``, ``role`` and ``text`` read a list of messages; ``fields`` lists (role,
    field) pairs of a flat record, absent and empty fields skipped.
    """

    shape: str
    path: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout("OBJECT<turns: ARRAY<OBJECT<role, text>>>", "turns", "role", "text"),
    Layout("OBJECT<messages: ARRAY<OBJECT<content, role>>>", "messages", "role", "content"),
    Layout("OBJECT<conversations: ARRAY<OBJECT<from, value>>>", "conversations", "from", "value"),
    Layout("OBJECT<input, instruction, output>", fields=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout("OBJECT<instruction, output>", fields=(("user", "instruction"), ("assistant", "output"))),
    Layout("OBJECT<prompt, response>", fields=(("user", "prompt"), ("assistant", "response"))),
    Layout("OBJECT<completion, prompt>", fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout("OBJECT<prompt, response, system>", fields=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
)
# Role names that mean the same speaker.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(record: Column) -> Column:
    """The nested field names of a VARIANT record, without the types of its values."""
    return F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT|ARRAY)[A-Z_]+(?:\([0-9, ]*\))?", "")


def _read(layout: Layout, record: Column) -> Column:
    if layout.path:
        kind = f"array<struct<`{layout.role}`:string,`{layout.text}`:string>>"
        listed = F.variant_get(record, f"$.{layout.path}", kind)
        return F.transform(listed, lambda m: F.struct(m[layout.role].alias("role"), m[layout.text].alias("text")))
    turns = F.array(*(F.struct(F.lit(r).alias("role"), F.variant_get(record, f"$.{f}", "string").alias("text")) for r, f in layout.fields))
    return F.filter(turns, lambda t: t["text"] != "")


def canonical_turns(records: DataFrame, record_col: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``layout_hash`` and ``turns``, an array of (role, text), to VARIANT records.

    Null roles and texts become empty strings.  Records of an undeclared layout, null
    records and records without a message keep null turns; their hash shows which
    mappings are still to be declared.
    """
    record = F.col(record_col)
    turns = F.lit(None).cast(TURNS)
    for layout in layouts:
        turns = F.when(F.col("layout_hash") == F.xxhash64(F.lit(layout.shape)), _read(layout, record)).otherwise(turns)
    names = F.create_map(*(F.lit(x) for pair in ROLE_NAMES.items() for x in pair))
    role = lambda t: F.coalesce(names[F.coalesce(t["role"], F.lit(""))], t["role"], F.lit(""))
    clean = lambda t: F.struct(role(t).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))
    hashed = records.withColumn("layout_hash", F.when(record.isNotNull(), F.xxhash64(field_paths(record))))
    return hashed.withColumn("turns", F.transform(turns, clean))


def _swap(text: Column, pairs: tuple[tuple[str, str], ...]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


# Every backslash of an escaped text starts one of these codes.
TEXT_CODES = (("\\", "\\b"), ("<turn ", "\\lturn "), ("</turn>", "\\l/turn>"))
ROLE_CODES = (("\\", "\\b"), (">", "\\g"), ("<", "\\l"))


def escape_text(text: Column) -> Column:
    return _swap(text, TEXT_CODES)


def unescape(text: Column) -> Column:
    return _swap(text, (("\\l", "<"), ("\\g", ">"), ("\\b", "\\")))


def format_chat(records: DataFrame, turns_col: str = "turns") -> DataFrame:
    """Add ``formatted``, the record in the template, and ``loss_spans``.

    ``loss_spans`` lists (start, end) of each assistant text within ``formatted``, in
    code points, end exclusive.  Null turns give null; no turns give an empty text.
    """
    heads = lambda t: F.concat(F.lit("<turn "), _swap(t["role"], ROLE_CODES), F.lit(">"))
    pieces = F.transform(turns_col, lambda t: F.struct(heads(t).alias("head"), escape_text(t["text"]).alias("body"), (t["role"] == "assistant").alias("learn")))
    begin = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))

    def step(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["head"])
        end = start + F.length(p["body"])
        spans = F.when(p["learn"], F.array_append(state["spans"], F.struct(start.alias("start"), end.alias("end")))).otherwise(state["spans"])
        return F.struct((end + len("</turn>\n")).alias("at"), spans.alias("spans"))

    return (
        records.withColumn("_pieces", pieces)
        .withColumn("formatted", F.array_join(F.transform("_pieces", lambda p: F.concat(p["head"], p["body"], F.lit("</turn>\n"))), ""))
        .withColumn("loss_spans", F.aggregate("_pieces", begin, step, lambda s: s["spans"]))
        .drop("_pieces")
    )


def parse_chat(formatted: Column) -> Column:
    """The (role, text) turns of a formatted record."""
    parts = F.filter(F.split(formatted, "</turn>\n", -1), lambda p: p != "")
    return F.transform(
        parts,
        lambda p: F.struct(
            unescape(F.substring(p, F.lit(7), F.instr(p, ">") - 7)).alias("role"),
            unescape(F.substring(p, F.instr(p, ">") + 1, F.length(p))).alias("text"),
        ),
    )


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def turns_to_records(rows: DataFrame) -> DataFrame:
    """One VARIANT record per conv_id from rows of (conv_id, turn, role, text).

    Turns stand in the order of ``turn``; rows that share it are ordered by role and text.
    """
    text = F.coalesce("text", F.lit(""))
    turns = F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))))
    plain = F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(F.to_variant_object(F.struct(plain.alias("turns"))).alias("record"))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations stored as one row per turn, and report what reads back."""
    done = format_chat(canonical_turns(turns_to_records(rows))).select("conv_id", "formatted", "loss_spans")
    back = done.withColumn("turns", parse_chat(F.col("formatted"))).withColumn("loss", loss_text(F.col("formatted"), F.col("loss_spans")))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

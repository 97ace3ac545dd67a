"""Range shards of near-equal byte size, cut at sampled splitters.

Records are ordered by (hash of the text, doc_id, row number), so equal texts lie
next to each other and usually share a shard.  Splitters come from a size-weighted
sample of those keys; a range that still holds too many rows (many tiny records
under few sampled bytes) is subdivided at keys sampled from itself.  Exact byte and
row totals of the ranges then place every record: its shard follows from its exact
offset in the ordered byte stream, so shard sizes differ by at most one record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrecon.session import cut_lineage

KEY = ("text_hash", "row_id", "row_no")


def _below(splitters: list[tuple[int, int, int]]) -> Column:
    """How many of the sorted ``splitters`` are at or below the row's key.

    The hash's leading byte picks the few splitters that can differ; those of
    smaller leading bytes are counted in advance.
    """
    if not splitters:
        return F.lit(0)
    by_byte: dict[int, list] = {b: [] for b in range(-128, 128)}
    for s in splitters:
        by_byte[s[0] >> 56].append(s)
    seen, rows = 0, []
    for b in range(-128, 128):
        rows.append((seen, by_byte[b]))
        seen += len(by_byte[b])
    text = "array({})".format(
        ",".join(
            "named_struct('n', {}, 'at', cast(array({}) as array<struct<h:bigint,i:bigint,r:bigint>>))".format(
                n, ",".join(f"named_struct('h', {h}L, 'i', {i}L, 'r', {r}L)" for h, i, r in at)
            )
            for n, at in rows
        )
    ).replace("-9223372036854775808L", "(-9223372036854775807L - 1L)")
    key = F.struct(F.col(KEY[0]).alias("h"), F.col(KEY[1]).alias("i"), F.col(KEY[2]).alias("r"))
    slot = F.expr(text)[(F.shiftright(F.col(KEY[0]), 56) + 128).cast("int")]
    return slot["n"] + F.size(F.filter(slot["at"], lambda s: s <= key))


def _sampled_keys(rows: DataFrame, weight: Column, total: int, wanted: int) -> list[tuple[int, int, int]]:
    """About ``wanted`` keys, each row drawn with a chance in proportion to ``weight``."""
    draw = F.pmod(F.xxhash64(*KEY, F.lit(17)), F.lit(1 << 40)) / float(1 << 40)
    chance = weight * (wanted / max(total, 1))
    return sorted(tuple(r) for r in rows.where(draw < chance).select(*KEY).collect())


def shard_by_size(
    docs: DataFrame,
    shards: int = 24,
    id_col: str = "doc_id",
    text_col: str = "text",
    ranges_per_shard: int = 16,
    rows_per_range: int = 1_000_000,
    oversampling: int = 16,
) -> DataFrame:
    """Put every record into one of ``shards`` shards of near-equal bytes.

    Returns ``id_col``, size (UTF-8 bytes of the text plus 8), text_crc32, shard and
    slot (the record's place within its shard, gapless from 0).  A null text counts as
    no bytes; repeated rows and repeated or null ids are kept as rows of their own; an
    empty table gives no rows.  The driver holds only the splitters:
    ``ranges_per_shard * shards`` plus one per ``rows_per_range`` rows, times
    ``oversampling`` while they are chosen.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    keyed = cut_lineage(
        docs.select(
            F.col(id_col).alias("id"),
            F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63) + 1)).alias("row_id"),
            F.xxhash64(text).alias("text_hash"),
            F.monotonically_increasing_id().alias("row_no"),
            (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
        ),
        "shard-keys",
    )
    rows, total = keyed.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    wanted = shards * ranges_per_shard + rows // rows_per_range
    sample = _sampled_keys(keyed, F.col("size"), total, wanted * oversampling)
    splitters = sample[oversampling // 2 :: oversampling]
    most = max(2 * rows // wanted, 256)
    while True:
        ranged = keyed.withColumn("range", _below(splitters))
        full = [r["range"] for r in ranged.groupBy("range").count().where(F.col("count") > 2 * most).collect()]
        if not full:
            break
        inside = ranged.where(F.col("range").isin(full))
        more = _sampled_keys(inside, F.lit(1.0), most, oversampling)[oversampling // 2 :: oversampling]
        if not set(more) - set(splitters):
            break
        splitters = sorted({*splitters, *more})

    # A running total over the ranges: one row each, as many as there are splitters.
    order = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy("range")
        .agg(F.sum("size").alias("range_bytes"), F.count("*").alias("range_rows"))
        .select(
            "range",
            F.coalesce(F.sum("range_bytes").over(order), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("range_rows").over(order), F.lit(0)).alias("rows_before"),
        )
    )
    inside = Window.partitionBy("range").orderBy(*KEY)
    placed = (
        ranged.withColumn("offset", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.expr("size div 2"))
        .withColumn("place", F.row_number().over(inside) - 1)
        .join(F.broadcast(starts), "range")
        .withColumn("shard", F.least(F.expr(f"({shards} * (offset + bytes_before)) div {max(total, 1)}"), F.lit(shards - 1)).cast("int"))
        .withColumn("row", F.col("place") + F.col("rows_before"))
    )
    placed = cut_lineage(placed.select("id", "size", "text_crc32", "shard", "row"), "shard-rows")
    first = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).cast("long").alias("slot")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return shard_by_size(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

"""The three matching tiers and the cascade that chains them.

Tier 1 pairs equal amounts one to one by occurrence number.  Tiers 2 and 3 keep
the candidates that rank first for both their deposit and their expected row
(one round of mutual best choice): tier 2 within the platform fee band, tier 3
by the nearest amount within ``max_diff``.

Both ranked tiers are computed without materialising the candidates of a whole
pay date, which grow quadratically with the rows of a date.  A deposit's best
expected row depends only on the deposit's amount, and an expected row's best
deposit only on the expected amount, so each side is first reduced to its
distinct amounts per pay date (keeping the best tie-break key per amount) and
the search runs between those reduced tables:

* it is a sorted-neighbour search: windows partitioned by pay date and a bucket of
  amounts find the neighbour at or below and at or above a point, which is the
  amount itself for the nearest tier and the amount plus or minus the fee for the
  fee tier;
* each candidate amount also enters the buckets next to its own that are within
  reach, so neighbours across a bucket edge are found in the same pass.  An amount
  has four candidates at most, however many amounts a date has, and a window
  partition never holds more distinct amounts than two buckets have cents.

The per-amount winners are joined back to the rows, and the mutual pairs are an
equi-join of the two choices.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrecon.config import ReconParams
from payrecon.session import cut_lineage

PAIR_COLUMNS = [
    "FechaPago",
    "Agregador",
    "Sucursal",
    "IdSuc",
    "Segmento",
    "FuenteMapeo",
    "Rastreo",
    "BancoIds",
    "Observacion",
    "ImporteBancoSuc",
    "ImporteEsperadoSuc",
]

# Expected-row fields that identify a candidate, in tie-break order after the
# distance: Rastreo, the amount, IdSuc, then the remaining output fields.
EXPECTED_KEY = ["Rastreo", "ImporteEsperado", "IdSuc", "Sucursal", "Segmento", "FuenteMapeo"]
EXPECTED_ROW = ["FechaPago"] + EXPECTED_KEY
DEPOSIT_ROW = ["FechaPago", "BancoId", "ImporteBanco"]

# Amounts are searched in windows of this width at least.
SEARCH_WIDTH = Decimal(100)


def _pairs(df: DataFrame, platform: str, label: str) -> DataFrame:
    """Lay a paired row out as a reconciliation outcome, keeping the numeric BancoId."""
    return df.select(
        "FechaPago",
        F.lit(platform).alias("Agregador"),
        "Sucursal",
        "IdSuc",
        "Segmento",
        "FuenteMapeo",
        "Rastreo",
        F.col("BancoId").cast("string").alias("BancoIds"),
        F.lit(label).alias("Observacion"),
        F.col("ImporteBanco").alias("ImporteBancoSuc"),
        F.col("ImporteEsperado").alias("ImporteEsperadoSuc"),
        "BancoId",
    )


# ---------------------------------------------------------------- tier 1

ID_BUCKET = 1 << 16
_NULL_BUCKET = -(1 << 62)


def number_by_id(df: DataFrame, keys: list[str], id_col: str, width: int = ID_BUCKET) -> DataFrame:
    """Add ``_rn``: row_number within ``keys`` ordered by ``id_col``, nulls first.

    Rows are numbered inside buckets of ``width`` consecutive ids, and each
    bucket's offset is the running count of the buckets before it, taken from a
    table with one row per (keys, bucket).  A task therefore holds at most one
    bucket of a group, however many rows the group has.
    """
    bucket = F.when(F.col(id_col).isNull(), F.lit(_NULL_BUCKET)).otherwise(
        F.floor(F.col(id_col) / F.lit(width))
    ).cast("bigint")
    local = df.withColumn("_bk", bucket).withColumn(
        "_lrn",
        F.row_number().over(
            Window.partitionBy(*keys, "_bk").orderBy(F.col(id_col).asc_nulls_first())
        ),
    )
    before = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        local.groupBy(*keys, "_bk")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    return (
        local.join(offsets, [*keys, "_bk"])
        .withColumn("_rn", (F.col("_lrn") + F.col("_off")).cast("int"))
        .drop("_bk", "_lrn", "_off")
    )



def match_exact(deposits: DataFrame, expected: DataFrame, params: ReconParams) -> DataFrame:
    """Pair the k-th deposit with the k-th expected row of equal date and amount.

    Deposits are numbered by BancoId and expected rows by Rastreo then IdSuc,
    ascending with nulls first, within each (FechaPago, amount); m deposits and n
    expected rows of one date and amount give min(m, n) pairs.  Expected rows of
    one pay date are bounded by the branch master (one per raw name and base
    date), so their window is bounded; deposits are numbered with
    :func:`number_by_id`, which never puts a whole (date, amount) group in one
    task.
    """
    d = number_by_id(deposits.select(*DEPOSIT_ROW), ["FechaPago", "ImporteBanco"], "BancoId")
    e = expected.select(*EXPECTED_ROW).withColumn(
        "_rn",
        F.row_number().over(
            Window.partitionBy("FechaPago", "ImporteEsperado").orderBy(
                F.col("Rastreo").asc_nulls_first(), F.col("IdSuc").asc_nulls_first()
            )
        ),
    )
    d = d.withColumnRenamed("FechaPago", "_d_fecha")
    joined = e.join(
        d,
        (e["FechaPago"] == d["_d_fecha"])
        & (e["ImporteEsperado"] == d["ImporteBanco"])
        & (e["_rn"] == d["_rn"]),
    )
    return _pairs(joined, params.platform, params.exact_label)


# ---------------------------------------------------------------- searches


def _bucket(amount: Column, width: Decimal) -> Column:
    return F.floor(amount / F.lit(width)).cast("bigint")


def _closest(
    probes: DataFrame, targets: DataFrame, offsets: list[Decimal], reach: Decimal
) -> DataFrame:
    """The target amounts next to each probe amount plus each offset, below and above.

    ``probes`` has (FechaPago, _p) and ``targets`` (FechaPago, _t, _payload), both
    with distinct amounts per date.  Returns (FechaPago, _p, _t, _payload, _gap),
    two rows per probe and offset at most, and every target that is nearest to such
    a point and within ``reach`` of it.  Only amounts are sorted; the payloads join
    the few amounts found.
    """
    width = max(reach * 2, SEARCH_WIDTH)
    points = probes.select(
        "FechaPago", "_p", F.explode(F.array(*[F.col("_p") + F.lit(x) for x in offsets])).alias("_amt")
    )
    probe_rows = points.select(
        "FechaPago", "_p", "_amt", F.lit(None).cast(targets.schema["_t"].dataType).alias("_t"), _bucket(F.col("_amt"), width).alias("_b")
    )
    # A target joins every window partition that a probe within reach may lie in.
    t = F.col("_t")
    target_rows = targets.select(
        "FechaPago",
        F.lit(None).cast(probes.schema["_p"].dataType).alias("_p"),
        t.alias("_amt"),
        "_t",
        F.explode(F.sequence(_bucket(t - F.lit(reach), width), _bucket(t + F.lit(reach), width))).alias("_b"),
    )
    # Both neighbours are running "last non-null" aggregates, which stream
    # through a sorted partition in one pass: ascending for the neighbour at or
    # below, descending for the one at or above.  Targets sort before probes of
    # the same amount, so an equal amount is found by both.
    running = (Window.unboundedPreceding, Window.currentRow)
    cell = Window.partitionBy("FechaPago", "_b")
    up = cell.orderBy("_amt", F.col("_p").asc_nulls_first()).rowsBetween(*running)
    down = cell.orderBy(F.col("_amt").desc(), F.col("_p").asc_nulls_first()).rowsBetween(*running)
    below = F.last("_t", ignorenulls=True).over(up)
    above = F.last("_t", ignorenulls=True).over(down)
    found = (
        probe_rows.unionByName(target_rows)
        .select("FechaPago", "_p", "_amt", below.alias("_below"), above.alias("_above"))
        .where(F.col("_p").isNotNull())
        .select("FechaPago", "_p", "_amt", F.explode(F.array_distinct(F.array("_below", "_above"))).alias("_t"))
        .where(F.abs(F.col("_t") - F.col("_amt")) <= F.lit(reach))
    )
    return found.join(targets, ["FechaPago", "_t"]).select(
        "FechaPago", "_p", "_t", "_payload", F.abs(F.col("_t") - F.col("_p")).alias("_gap")
    )


def _fee_band_candidates(
    probes: DataFrame, targets: DataFrame, params: ReconParams
) -> DataFrame:
    """The partner amounts whose gap is nearest to the fee, within its tolerance.

    Same input as :func:`_closest`.  Returns (FechaPago, _p, _t, _payload, _dist,
    _gap) where _dist is the distance of the gap from the fee.
    """
    dist = F.abs(F.col("_gap") - F.lit(params.fee))
    near = _closest(probes, targets, [-params.fee, params.fee], params.fee_tolerance)
    return near.where(dist <= F.lit(params.fee_tolerance)).select("FechaPago", "_p", "_t", "_payload", dist.alias("_dist"), "_gap")


def _nearest_candidates(
    probes: DataFrame, targets: DataFrame, params: ReconParams
) -> DataFrame:
    """The partner amounts nearest to each probe amount, below and above, within max_diff.

    Same input and output layout as :func:`_fee_band_candidates`; here _dist is
    the absolute gap as well.
    """
    near = _closest(probes, targets, [Decimal(0)], params.max_diff)
    return near.select("FechaPago", "_p", "_t", "_payload", F.col("_gap").alias("_dist"), "_gap")


def _mutual_best(
    deposits: DataFrame,
    expected: DataFrame,
    search,
    params: ReconParams,
    label: str,
) -> DataFrame:
    """Pairs that rank first for their deposit and for their expected row's Rastreo.

    Ranking order: the search's distance, then the absolute gap, then BancoId,
    Rastreo, ImporteEsperado and IdSuc ascending with nulls first.  Identical
    candidates (from repeated rows) form one pair.
    """
    dep_rows = deposits.select(*DEPOSIT_ROW)
    exp_rows = expected.select(*EXPECTED_ROW)

    # Per pay date and amount, the best row of each side: the expected row with
    # the lowest tie-break key and the deposit with the lowest BancoId.  Each
    # table is the probe list of one search and the candidate list of the other.
    exp_by_amount = exp_rows.groupBy("FechaPago", "ImporteEsperado").agg(
        F.min(F.struct("Rastreo", "IdSuc", "Sucursal", "Segmento", "FuenteMapeo")).alias("_best")
    )
    dep_by_amount = dep_rows.groupBy("FechaPago", "ImporteBanco").agg(
        F.min("BancoId").alias("_best")
    )

    # Each deposit amount's best expected row.
    dep_cands = search(
        dep_by_amount.select("FechaPago", F.col("ImporteBanco").alias("_p")),
        exp_by_amount.select(
            "FechaPago", F.col("ImporteEsperado").alias("_t"), F.col("_best").alias("_payload")
        ),
        params,
    )
    dep_choice = dep_cands.groupBy("FechaPago", F.col("_p").alias("ImporteBanco")).agg(
        F.min(
            F.struct(
                "_dist",
                "_gap",
                F.col("_payload.Rastreo").alias("Rastreo"),
                F.col("_t").alias("ImporteEsperado"),
                F.col("_payload.IdSuc").alias("IdSuc"),
                F.col("_payload.Sucursal").alias("Sucursal"),
                F.col("_payload.Segmento").alias("Segmento"),
                F.col("_payload.FuenteMapeo").alias("FuenteMapeo"),
            )
        ).alias("_c")
    )
    dep_pick = dep_rows.join(dep_choice, ["FechaPago", "ImporteBanco"]).select(
        "FechaPago",
        "BancoId",
        "ImporteBanco",
        *[F.col(f"_c.{k}").alias(f"_d_{k}") for k in EXPECTED_KEY],
    )

    # Each expected amount's best deposit, then each Rastreo group's best.
    exp_cands = search(
        exp_by_amount.select("FechaPago", F.col("ImporteEsperado").alias("_p")),
        dep_by_amount.select(
            "FechaPago",
            F.col("ImporteBanco").alias("_t"),
            F.struct(F.col("_best").alias("BancoId")).alias("_payload"),
        ),
        params,
    )
    exp_choice = exp_cands.groupBy("FechaPago", F.col("_p").alias("ImporteEsperado")).agg(
        F.min(
            F.struct(
                "_dist",
                "_gap",
                F.col("_payload.BancoId").alias("BancoId"),
                F.col("_t").alias("ImporteBanco"),
            )
        ).alias("_c")
    )
    per_row = exp_rows.join(exp_choice, ["FechaPago", "ImporteEsperado"])
    exp_pick = per_row.groupBy("FechaPago", "Rastreo").agg(
        F.min(
            F.struct(
                F.col("_c._dist").alias("_dist"),
                F.col("_c._gap").alias("_gap"),
                F.col("_c.BancoId").alias("BancoId"),
                "Rastreo",
                "ImporteEsperado",
                "IdSuc",
                "Sucursal",
                "Segmento",
                "FuenteMapeo",
            )
        ).alias("_e")
    ).select(
        F.col("FechaPago").alias("_e_FechaPago"),
        *[F.col(f"_e.{k}").alias(f"_e_{k}") for k in ["BancoId"] + EXPECTED_KEY],
    )

    cond = (F.col("FechaPago") == F.col("_e_FechaPago")) & (
        F.col("BancoId") == F.col("_e_BancoId")
    )
    for k in EXPECTED_KEY:
        cond = cond & F.col(f"_d_{k}").eqNullSafe(F.col(f"_e_{k}"))
    # Repeated deposit rows give repeated picks; the pair itself forms once.
    pairs = (
        dep_pick.join(exp_pick, cond)
        .select("FechaPago", "BancoId", "ImporteBanco", *[F.col(f"_d_{k}").alias(k) for k in EXPECTED_KEY])
        .dropDuplicates()
    )
    return _pairs(pairs, params.platform, label)


def match_fee(deposits: DataFrame, expected: DataFrame, params: ReconParams) -> DataFrame:
    """Tier 2: mutual first choices whose gap is the platform fee within the tolerance."""
    return _mutual_best(deposits, expected, _fee_band_candidates, params, params.fee_label)


def match_nearest(deposits: DataFrame, expected: DataFrame, params: ReconParams) -> DataFrame:
    """Tier 3: mutual first choices by nearest amount within ``max_diff``."""
    return _mutual_best(deposits, expected, _nearest_candidates, params, params.nearest_label)


# ---------------------------------------------------------------- cascade


def remove_matched(
    deposits: DataFrame, expected: DataFrame, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Drop deposits by (FechaPago, BancoId) and expected rows by (FechaPago, Rastreo).

    Plain equality: a null Rastreo is never removed, and rows sharing a key
    leave together.
    """
    used_deposits = pairs.select("FechaPago", "BancoId")
    used_expected = pairs.select("FechaPago", "Rastreo")
    return (
        deposits.join(used_deposits, ["FechaPago", "BancoId"], "left_anti"),
        expected.join(used_expected, ["FechaPago", "Rastreo"], "left_anti"),
    )


@dataclass
class CascadeResult:
    exact: DataFrame
    fee: DataFrame
    nearest: DataFrame
    deposits_left: DataFrame
    expected_left: DataFrame

    @property
    def pairs(self) -> DataFrame:
        return self.exact.unionByName(self.fee).unionByName(self.nearest)


@dataclass
class FirstTiers:
    """Pairs of the exact and fee tiers, and the rows that both leave."""

    exact: DataFrame
    fee: DataFrame
    deposits_left: DataFrame
    expected_left: DataFrame


def match_first_tiers(
    deposits: DataFrame,
    expected_positive: DataFrame,
    params: ReconParams,
    materialize=None,
) -> FirstTiers:
    """Run the exact tier, then the fee tier on what it left.

    Each tier's pairs are stored once (``materialize``, by default a Parquet
    table in the checkpoint folder), so a later tier and the remainders read
    stored rows instead of re-running every earlier tier's plan.  The inputs
    should already be stored or be plain scans.
    """
    materialize = materialize or cut_lineage
    deposits = deposits.select(*DEPOSIT_ROW)
    expected = expected_positive.select(*EXPECTED_ROW)
    exact = materialize(match_exact(deposits, expected, params), "tier-exact")
    d1, e1 = remove_matched(deposits, expected, exact)
    fee = materialize(match_fee(d1, e1, params), "tier-fee")
    return FirstTiers(exact, fee, *remove_matched(d1, e1, fee))


def match_cascade(
    deposits: DataFrame,
    expected_positive: DataFrame,
    params: ReconParams,
    materialize=None,
) -> CascadeResult:
    """Run the exact, fee and nearest tiers in order, each on what the earlier left."""
    materialize = materialize or cut_lineage
    first = match_first_tiers(deposits, expected_positive, params, materialize)
    d2, e2 = first.deposits_left, first.expected_left
    nearest = materialize(match_nearest(d2, e2, params), "tier-nearest")
    d3, e3 = remove_matched(d2, e2, nearest)
    return CascadeResult(first.exact, first.fee, nearest, d3, e3)


def count_unmatched(deposits_left: DataFrame, expected_left: DataFrame) -> DataFrame:
    """Per pay date, the deposits and expected rows left, 0 for a side with none."""
    d = deposits_left.groupBy("FechaPago").agg(F.count(F.lit(1)).alias("DepositosRestantes"))
    e = expected_left.groupBy("FechaPago").agg(F.count(F.lit(1)).alias("EsperadosRestantes"))
    return d.join(e, "FechaPago", "full").select(
        "FechaPago",
        F.coalesce("DepositosRestantes", F.lit(0)).cast("bigint").alias("DepositosRestantes"),
        F.coalesce("EsperadosRestantes", F.lit(0)).cast("bigint").alias("EsperadosRestantes"),
    )


def remainders(deposits_left: DataFrame, expected_left: DataFrame) -> DataFrame:
    """Expected rows never paired (Lado ESPERADO) and deposits never used (Lado BANCO)."""
    e = expected_left.select(
        F.lit("ESPERADO").alias("Lado"),
        "FechaPago",
        F.lit(None).cast("bigint").alias("BancoId"),
        "Sucursal",
        "IdSuc",
        "Segmento",
        "FuenteMapeo",
        "Rastreo",
        F.col("ImporteEsperado").alias("Importe"),
    )
    d = deposits_left.select(
        F.lit("BANCO").alias("Lado"),
        "FechaPago",
        "BancoId",
        F.lit(None).cast("string").alias("Sucursal"),
        F.lit(None).cast("bigint").alias("IdSuc"),
        F.lit(None).cast("string").alias("Segmento"),
        F.lit(None).cast("string").alias("FuenteMapeo"),
        F.lit(None).cast("string").alias("Rastreo"),
        F.col("ImporteBanco").alias("Importe"),
    )
    return e.unionByName(d)


def match_nearest_iterated(
    deposits: DataFrame,
    expected: DataFrame,
    params: ReconParams,
    materialize=None,
) -> DataFrame:
    """Nearest-amount matching repeated until a round forms no new pair.

    Round 1 is :func:`match_nearest`; each later round runs the same rule on the
    deposits and expected rows no earlier round paired (removed by plain key
    equality, as between the cascade's tiers).  Pairs carry ``Ronda``.  Each
    round is one distributed job whose pairs are stored once.  Pairs never cross
    pay dates, so a date that forms no pair in a round is finished and only the
    others are searched again.
    """
    materialize = materialize or cut_lineage
    d = materialize(deposits.select(*DEPOSIT_ROW), "iter-deposits")
    e = materialize(expected.select(*EXPECTED_ROW), "iter-expected")
    rounds = []
    n = 0
    while True:
        n += 1
        pairs = materialize(
            match_nearest(d, e, params).withColumn("Ronda", F.lit(n)), f"iter-round-{n}"
        )
        if pairs.isEmpty():
            break
        rounds.append(pairs)
        active = pairs.select("FechaPago").distinct()
        d, e = (x.join(active, "FechaPago", "left_semi") for x in remove_matched(d, e, pairs))
        d, e = materialize(d, "iter-deposits"), materialize(e, "iter-expected")
    if not rounds:
        return pairs
    out = rounds[0]
    for r in rounds[1:]:
        out = out.unionByName(r)
    return out

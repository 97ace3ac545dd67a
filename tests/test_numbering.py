"""Bucketed numbering equals a plain row_number, also across bucket edges."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from payrecon.operators.matching import number_by_id


def test_number_by_id_matches_row_number(spark):
    rows = [("a", i * 7 % 50) for i in range(60)] + [("b", None), ("b", 3), ("b", 3), ("c", 1)]
    df = spark.createDataFrame(rows, "g string, id bigint")
    got = [tuple(r) for r in number_by_id(df, ["g"], "id", width=4).collect()]
    want = [
        tuple(r)
        for r in df.withColumn(
            "_rn", F.row_number().over(Window.partitionBy("g").orderBy(F.col("id").asc_nulls_first()))
        ).collect()
    ]
    # Rows tied on id are identical, so the sorted (group, id, number) lists agree.
    key = lambda rows: sorted((g, -1 if i is None else i, n) for g, i, n in rows)
    assert key(got) == key(want)

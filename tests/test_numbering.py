"""Skew-safe numbering against the plain window numbering it replaces."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from breachboard.operators.numbering import number_within_groups


def _window_numbers(df, keys, order, lag):
    rest = [c for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order, *[F.col(c).asc_nulls_last() for c in rest])
    out = df.select("*", F.row_number().over(w).alias("rn"), *[F.lag(c).over(w).alias("prev_" + c) for c in lag])
    return sorted(out.collect(), key=repr)


def test_matches_window_with_hot_key_nulls_and_copies(spark):
    rows = []
    # One key holds most rows, spread over many distinct values and copies.
    for i in range(400):
        rows.append(("hot", i % 37, f"v{i % 11}"))
    rows += [("hot", 5, "v5")] * 50
    rows += [("cold", 1, None), ("cold", 1, None), ("cold", None, "a"), (None, 2, "b"), (None, 2, "b"), (None, None, None)]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    order = [F.col("t").asc_nulls_last()]
    got = number_within_groups(df, ["k"], order, rn="rn", lag=["t"], partitions=6)
    assert sorted(got.collect(), key=repr) == _window_numbers(df, ["k"], order, ["t"])


def test_single_partition_and_many_partitions_agree(spark):
    rows = [(k % 3, k % 5, k) for k in range(60)] + [(0, 0, 0)] * 7
    df = spark.createDataFrame(rows, "k int, t int, x int")
    order = [F.col("t").desc()]
    one = number_within_groups(df, ["k"], order, partitions=1)
    many = number_within_groups(df, ["k"], order, partitions=16)
    assert sorted(one.collect(), key=repr) == sorted(many.collect(), key=repr)
    assert sorted(many.collect(), key=repr) == _window_numbers(df, ["k"], order, [])


def test_large_multiplicity_is_expanded_in_chunks(spark, monkeypatch):
    import breachboard.operators.numbering as numbering

    monkeypatch.setattr(numbering, "EXPAND_CHUNK", 4)
    rows = [("a", 1)] * 11 + [("a", 2)] * 3 + [("b", 1)]
    df = spark.createDataFrame(rows, "k string, t int")
    got = numbering.number_within_groups(df, ["k"], [F.col("t")], lag=["t"], partitions=3)
    assert sorted(got.collect(), key=repr) == _window_numbers(df, ["k"], [F.col("t")], ["t"])


def test_surplus_copy_numbers_match_find_duplicates(spark, monkeypatch):
    import breachboard.operators.numbering as numbering
    from breachboard.operators import quality

    monkeypatch.setattr(numbering, "EXPAND_CHUNK", 3)
    rows = [(1, "a")] * 9 + [(1, "b")] * 2 + [(2, "x")] + [(None, "n")] * 4 + [(3, None), (3, "c")]
    df = spark.createDataFrame(rows, "incident_id long, v string")
    got = sorted(quality.surplus_copy_numbers(df).collect(), key=repr)
    want = sorted(quality.find_duplicates(df).select("incident_id", F.col("rn").alias("copy_number")).collect(), key=repr)
    assert got == want
    assert len(got) == 10 + 3 + 1


def test_numbers_do_not_depend_on_exchange_reuse(spark):
    rows = spark.range(60_000).selectExpr("id % 3 as k", "hash(id) as t", "id as x")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = number_within_groups(rows, ["k"], [F.col("t").asc()], partitions=8)
        w = Window.partitionBy("k").orderBy("t", "x")
        want = rows.withColumn("rn", F.row_number().over(w).cast("long"))
        assert got.exceptAll(want).count() == 0 and got.count() == 60_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")

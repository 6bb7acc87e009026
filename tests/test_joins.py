"""Checked-size joins give the same rows whether they broadcast or shuffle."""

from pyspark.sql import functions as F

from faresight.operators.joins import join_small


def test_salted_shuffle_join_equals_broadcast_join_with_a_hot_key(spark):
    # One key holds most rows of the big side, as a hot driver or batch would.
    big = spark.range(3000).select(
        F.when(F.col("id") % 3 != 0, F.lit(7)).otherwise(F.col("id") % 11).alias("k"),
        F.col("id").alias("v"))
    small = spark.range(11).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    broadcast = join_small(big, small, on="k").collect()
    shuffled = join_small(big, small, on="k", row_limit=0, salt_buckets=5).collect()
    assert sorted(map(tuple, broadcast)) == sorted(map(tuple, shuffled))
    left = join_small(big, small.where("k < 5"), on="k", how="left", row_limit=0).count()
    assert left == big.count()

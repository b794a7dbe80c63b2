import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tapline.operators.keys import assign_ids


def test_assign_ids_equals_global_row_number(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 1000).alias("k"), (F.col("id") % 3).alias("v"))
    got = assign_ids(df, ["k", "v"], start_after=10, partitions=7)
    expect = df.withColumn("id", F.row_number().over(Window.orderBy("k", "v")) + 10)
    assert sorted(map(tuple, got.select("id", "k", "v").collect())) == sorted(map(tuple, expect.select("id", "k", "v").collect()))


def stock(spark, rows):
    return spark.createDataFrame(rows, "glass_type string, stock bigint, bar string, counted_at timestamp_ntz")


def sales(spark, rows):
    return spark.createDataFrame(rows, "time timestamp_ntz, drink string, amount double, location string")

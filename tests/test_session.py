"""Frames that are broadcast are computed once, and the rows of a scan are dealt to all cores."""

from pyspark.sql import functions as F

from tapline.session import broadcast_if_small, spread


def test_small_frames_are_not_computed_again(spark):
    small = broadcast_if_small(spark.range(3).select(F.format_string("%03d", "id").alias("key")))
    assert "format_string" not in small._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.key for r in small.collect()) == ["000", "001", "002"]
    large = broadcast_if_small(spark.range(3), max_rows=2)
    assert large.count() == 3 and "ResolvedHint" not in large._jdf.queryExecution().analyzed().toString()


def rows_by_partition(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_one_large_row_group_is_spread(spark, work):
    spark.range(20_000).withColumn("text", F.sha2(F.col("id").cast("string"), 256)).coalesce(1).write.parquet(f"{work}/lines")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")  # cuts the file's one row group into many partitions
    try:
        scan = spark.read.parquet(f"{work}/lines")
        assert scan.rdd.getNumPartitions() >= 8 and len(rows_by_partition(scan)) == 1
        sizes = rows_by_partition(spread(scan, 8))
        assert len(sizes) == 8 and sum(sizes) == 20_000 and max(sizes) < 5_000
        even = spark.range(800, numPartitions=8)
        assert spread(even, 8) is even
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)

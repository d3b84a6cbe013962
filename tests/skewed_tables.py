"""Made-up tables with one hot key, for tests of skewed joins."""

from pyspark.sql import functions as F


def skewed_tables(spark, rows=1_000_000, hot_rows=800_000, dim_rows=100_000):
    """Facts of which key 0 holds ``hot_rows`` and more, and a dimension with each key once."""
    hot = spark.range(hot_rows).selectExpr("id", "0L key")
    rest = spark.range(hot_rows, rows).selectExpr("id", f"id % {dim_rows} key")
    fact = hot.union(rest).withColumn("value", F.col("id") % 17)
    return fact, spark.range(dim_rows).toDF("key").withColumn("dim_value", F.col("key"))

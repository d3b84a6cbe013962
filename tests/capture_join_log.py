"""Run one hot-key join in its own Spark application with event logging on.

Usage: python capture_join_log.py MODE EVENT_DIR OUT_DIR  (MODE is baseline or salted)
"""

import sys
from pathlib import Path


def main(mode: str, event_dir: str, out_dir: str) -> None:
    sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
    from stagelens.operators import joins
    from stagelens.session import build_session
    from tests.skewed_tables import skewed_tables

    # Uncompressed and without adaptive execution, the log shows each shuffle partition as one task.
    logged = {"spark.eventLog.enabled": "true", "spark.eventLog.dir": event_dir, "spark.eventLog.compress": "false"}
    plain = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    spark = build_session("local[4]", f"hot-key-join-{mode}", {**logged, **plain})
    fact, dim = skewed_tables(spark)
    if mode == "baseline":
        joined = joins.merge_join(fact, dim, partitions=32)
    else:
        hot = spark.createDataFrame([(0, 16)], "key bigint, buckets int")
        joined = joins.salted_join(fact, dim, joins.hot_key_buckets(hot), partitions=32)
    joined.select("id", "key", "value", "dim_value").write.mode("overwrite").parquet(out_dir)
    spark.stop()


if __name__ == "__main__":
    main(*sys.argv[1:4])

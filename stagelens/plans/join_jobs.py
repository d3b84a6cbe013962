"""Ready-to-run jobs over a folder of join tables (``join_facts``, ``join_dims``, ``salt_keys``)
and the experiment registry (``app_runs``).

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.  Jobs that
must write (result tables, reports) write under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagelens.operators import joins, keys, placement, summaries, verify
from stagelens.plans import experiment, runs
from stagelens.plans.log_jobs import open_logs, open_session_logs
from stagelens.session import input_output_path
from stagelens.sources.reports import write_json_lines
from stagelens.sources.tables import read_table, write_table

RESULT_COLUMNS = experiment.RESULT_COLUMNS


def read_join_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``join_facts``, ``join_dims`` and ``salt_keys`` from Parquet tables in one folder."""
    return tuple(
        spark.read.parquet(f"{tables_dir}/{name}.parquet")
        for name in ("join_facts", "join_dims", "salt_keys")
    )


def merge_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts joined to dimensions on key, both hash-partitioned into 32 partitions, no broadcast."""
    fact, dim, _ = read_join_tables(spark, tables_dir)
    return joins.merge_join(fact, dim).select(*RESULT_COLUMNS)


def adaptive_skew_join(
    spark: SparkSession, tables_dir: str, split: joins.SkewSplit = joins.SkewSplit()
) -> DataFrame:
    """The same join run with adaptive skew splitting, written and read back.

    The join has to execute while its settings are in force, so the job runs
    it to a table under the shared folder and returns that table.
    """
    fact, dim, _ = read_join_tables(spark, tables_dir)
    result, _ = experiment.adaptive_join_written(fact, dim, input_output_path(spark, tables_dir, "adaptive-join"), split=split)
    return result


def salt_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact row with its salt: id mod buckets for declared hot keys, 0 otherwise."""
    fact, _, salt_keys = read_join_tables(spark, tables_dir)
    return joins.salt_fact(fact, joins.hot_key_buckets(salt_keys)).select("id", "key", "value", "salt")


def replicate_hot_dims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension rows, hot ones copied once per salt bucket."""
    _, dim, salt_keys = read_join_tables(spark, tables_dir)
    return joins.replicate_dim(dim, joins.hot_key_buckets(salt_keys)).select("key", "dim_value", "salt")


def salted_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salted facts joined to replicated dimensions on key and salt, salt dropped."""
    fact, dim, salt_keys = read_join_tables(spark, tables_dir)
    return joins.salted_join(fact, dim, joins.hot_key_buckets(salt_keys)).select(*RESULT_COLUMNS)


def multiset_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows by which the plain and the salted join differ (empty when they agree)."""
    fact, dim, salt_keys = read_join_tables(spark, tables_dir)
    left = joins.merge_join(fact, dim)
    right = joins.salted_join(fact, dim, joins.hot_key_buckets(salt_keys))
    return verify.multiset_diff(left, right, RESULT_COLUMNS)


def compare_join_strategies(
    spark: SparkSession, tables_dir: str, split: joins.SkewSplit = joins.SkewSplit()
) -> DataFrame:
    """Adaptive and salted results against the plain join; fails after reporting on a mismatch."""
    fact, dim, salt_keys = read_join_tables(spark, tables_dir)
    baseline = joins.merge_join(fact, dim).select(*RESULT_COLUMNS)
    adaptive, _ = experiment.adaptive_join_written(fact, dim, input_output_path(spark, tables_dir, "adaptive-join"), split=split)
    salted = joins.salted_join(fact, dim, joins.hot_key_buckets(salt_keys)).select(*RESULT_COLUMNS)
    return verify.compare_strategies(
        baseline, {"adaptive_skew_join": adaptive, "salted_join": salted}, RESULT_COLUMNS
    )


def join_result_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The join written to a folder (overwriting) and read back, chosen columns only."""
    fact, dim, _ = read_join_tables(spark, tables_dir)
    path = input_output_path(spark, tables_dir, "join-result")
    write_table(joins.merge_join(fact, dim).select(*RESULT_COLUMNS), path)
    return read_table(spark, path, RESULT_COLUMNS)


def compare_stored_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored results of the plain and the salted join, compared by sums of row hashes.

    One row: the rows of each result, and how many only one of them has.  Only
    rows in ranges that differ are shuffled, so equal results cost a scan each.
    """
    fact, dim, salt_keys = read_join_tables(spark, tables_dir)
    results = {
        "plain": joins.merge_join(fact, dim),
        "salted": joins.salted_join(fact, dim, joins.hot_key_buckets(salt_keys)),
    }
    stored = []
    for name, result in results.items():
        path = input_output_path(spark, tables_dir, f"stored-{name}-join")
        write_table(result.select(*RESULT_COLUMNS), path)
        stored.append(read_table(spark, path))
    changed = verify.stored_differences(*stored, RESULT_COLUMNS).agg(
        F.count_if(F.col("side") == "left").alias("plain_only"), F.count_if(F.col("side") == "right").alias("salted_only")
    )
    rows = [frame.agg(F.count("*").alias(f"{name}_rows")) for name, frame in zip(results, stored, strict=True)]
    return rows[0].join(rows[1]).join(changed)


def hot_key_join_experiment(
    spark: SparkSession, tables_dir: str, split: joins.SkewSplit = joins.SkewSplit()
) -> DataFrame:
    """Plain, adaptive and salted joins written and verified equal; one row per mode."""
    fact, dim, salt_keys = read_join_tables(spark, tables_dir)
    return experiment.hot_key_join_experiment(
        fact, dim, salt_keys, input_output_path(spark, tables_dir, "hot-key-join"), split=split
    )


def join_mitigation_timing(
    spark: SparkSession, tables_dir: str, split: joins.SkewSplit = joins.SkewSplit()
) -> DataFrame:
    """How long each mode's join takes, and its speed-up over the plain join."""
    fact, dim, salt_keys = read_join_tables(spark, tables_dir)
    return experiment.join_mitigation_timing(
        fact, dim, salt_keys, input_output_path(spark, tables_dir, "join-timing"), split=split
    )


def join_key_frequencies(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent fact keys with rows, share, dimension rows and joined rows."""
    fact, dim, _ = read_join_tables(spark, tables_dir)
    return keys.join_key_frequencies(fact, dim, k)


def dimension_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension keys breaking one-row-per-key, orphan fact keys and stale hot keys."""
    fact, dim, salt_keys = read_join_tables(spark, tables_dir)
    return keys.dimension_key_audit(fact, dim, salt_keys)


def salt_bucket_search(spark: SparkSession, tables_dir: str, partitions: int = 32) -> DataFrame:
    """The smallest power-of-two salt bucket count per declared hot key."""
    fact, _, salt_keys = read_join_tables(spark, tables_dir)
    return keys.salt_bucket_search(fact, salt_keys, partitions)


def salted_key_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per hot key and salt after salting, with each slice's share of its key."""
    fact, _, salt_keys = read_join_tables(spark, tables_dir)
    hot = joins.hot_key_buckets(salt_keys)
    return keys.salted_key_distribution(joins.salt_fact(fact, hot), hot)


def approx_join_key_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys holding at least 1% of rows, found in one bounded-memory pass."""
    fact, _, _ = read_join_tables(spark, tables_dir)
    return keys.approx_heavy_hitters(fact, phi=0.01, eps=0.001)


def approx_distinct_join_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-null keys and exact row counts of facts and dimensions."""
    fact, dim, _ = read_join_tables(spark, tables_dir)
    return keys.approx_distinct_keys({"join_facts": fact, "join_dims": dim})


def approx_key_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many keys match and how many have no partner, from one stored sketch per table."""
    fact, dim, _ = read_join_tables(spark, tables_dir)
    sketches = {}
    for name, table in (("join_facts", fact), ("join_dims", dim)):
        path = input_output_path(spark, tables_dir, f"key-sketches/{name}")
        write_table(summaries.key_sketch(table), path)
        sketches[name] = read_table(spark, path)
    return summaries.key_overlap(sketches["join_facts"], sketches["join_dims"])


def predict_partition_load(spark: SparkSession, tables_dir: str, partitions: int = joins.DEFAULT_PARTITIONS) -> DataFrame:
    """What each shuffle partition of the plain and of the salted join would read and yield."""
    fact, dim, salt_keys = read_join_tables(spark, tables_dir)
    return placement.predict_partition_load(fact, dim, joins.hot_key_buckets(salt_keys), partitions)


# -- experiment registry ---------------------------------------------------------------------
def read_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry of experiment runs."""
    return spark.read.parquet(f"{tables_dir}/app_runs.parquet")


def run_wall_time_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised mode: runs, timed runs, mean and maximum wall time."""
    return runs.run_wall_time_by_mode(read_runs(spark, tables_dir))


def summarize_experiment_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary per registered run; also written as a JSON report under the shared folder."""
    summaries = runs.summarize_experiment_runs(read_runs(spark, tables_dir), open_logs(spark, tables_dir))
    return _reported(summaries, input_output_path(spark, tables_dir, "run-summaries"))


def summarize_job_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary per job group of each shared session; also written as a JSON report under the shared folder."""
    summaries = runs.summarize_job_groups(open_session_logs(spark, tables_dir))
    return _reported(summaries, input_output_path(spark, tables_dir, "job-group-summaries"))


def _reported(summaries: DataFrame, path: str) -> DataFrame:
    """The summaries as read back from the JSON report written to ``path``."""
    write_json_lines(summaries, path)
    return summaries.sparkSession.read.schema(summaries.schema).json(path)


def check_experiment_controls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settings and versions in which each mitigated run differs from its baseline."""
    return runs.check_experiment_controls(read_runs(spark, tables_dir), open_logs(spark, tables_dir))


def compare_runs_before_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each mitigated run's figures beside its baseline's, one row per figure."""
    return runs.compare_runs_before_after(read_runs(spark, tables_dir), open_logs(spark, tables_dir))


def mitigation_effect_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether adaptive and salted joins differ from the plain join of the same repetition by more than chance."""
    return runs.mitigation_effect_test(open_session_logs(spark, tables_dir))

"""Event-log layout: which files form which log, in which order, and whether they can be read.

A *log* is either a single file ``ROOT/NAME[.codec][.inprogress]`` or a rolling
directory ``ROOT/eventlog_v2_APPID/`` whose segments ``events_N_APPID[.codec]``
are read in numeric order of ``N``; other files of the directory (status
files) hold no events.  The path of the file or directory is the log's
``event_log``.

Inputs are two tables as a reader finds them:

* ``log_files``: ``path``, ``size_bytes``, ``modified_at`` for every listed file;
* ``log_lines``: ``path``, ``line_number`` (1-based within the file), ``line``.

:func:`read_log_folder` produces both from real files on any Hadoop-compatible
file system.  Everything here works on one row per file, except
:func:`read_event_logs`, which streams the lines through a single join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagelens.functions.columns import file_name, last_suffix

# A file directly inside a rolling-log directory; group 1 is the directory.
ROLLING_MEMBER = r"^(.*/eventlog_v2_[^/]*)/[^/]+$"
# Segment number of a rolling-log segment name such as events_12_app-1.
SEGMENT_NUMBER = r"^events_(\d+)_"

# Codec named by the last file suffix, compared without case; other suffixes are plain text.
CODEC_BY_SUFFIX = {"gz": "gz", "zstd": "zstd", "zst": "zstd", "lz4": "lz4", "snappy": "snappy"}
# Codecs Spark's text reader cannot decode from event-log files.
UNSUPPORTED_CODECS = ("lz4", "snappy")

# Reasons a log is rejected or partly skipped, in the order they are checked.
REJECT_REASONS = ("unsupported_codec", "no_segments", "corrupt")


def codec_of(name: Column) -> Column:
    """Codec of a file from its last suffix: gz, zstd, lz4, snappy or plain."""
    suffix = last_suffix(name)
    codec = F.lit("plain")
    for ext, label in reversed(list(CODEC_BY_SUFFIX.items())):
        codec = F.when(suffix == ext, F.lit(label)).otherwise(codec)
    return codec


def log_of(path: Column) -> Column:
    """The log that a file belongs to: its rolling-log directory, or else the file itself."""
    directory = F.regexp_extract(path, ROLLING_MEMBER, 1)
    # Every line has a path, and most paths need no closer look.
    return F.when(path.contains("/eventlog_v2_") & (directory != ""), directory).otherwise(path)


def file_catalog(log_files: DataFrame) -> DataFrame:
    """One row per listed file, placed in its log.

    Columns: ``path``, ``event_log``, ``layout`` (single or rolling),
    ``file_name``, ``is_segment`` (the file holds events), ``segment_index``,
    ``segment_order`` (1-based position among the log's segments, null for
    status files), ``codec``, ``supported``, ``in_progress``.
    """
    path = F.col("path")
    rolling = log_of(path) != path
    name = file_name(path)
    is_segment = ~rolling | name.startswith("events_")
    number = F.regexp_extract(name, SEGMENT_NUMBER, 1).try_cast("bigint")
    codec = codec_of(name)
    files = log_files.select(
        "path",
        log_of(path).alias("event_log"),
        F.when(rolling, F.lit("rolling")).otherwise(F.lit("single")).alias("layout"),
        name.alias("file_name"),
        is_segment.alias("is_segment"),
        F.when(is_segment, F.coalesce(number, F.lit(0).cast("bigint"))).alias("segment_index"),
        codec.alias("codec"),
        (~codec.isin(*UNSUPPORTED_CODECS)).alias("supported"),
        F.lower(name).endswith(".inprogress").alias("in_progress"),
    )
    order = Window.partitionBy("event_log", "is_segment").orderBy("segment_index", "file_name")
    return files.withColumn(
        "segment_order", F.when(F.col("is_segment"), F.row_number().over(order))
    )


def check_log_codecs(log_files: DataFrame) -> DataFrame:
    """Every file that holds events, with its codec and whether Spark can read it."""
    return file_catalog(log_files).filter("is_segment").select("path", "codec", "supported")


def order_log_segments(log_files: DataFrame) -> DataFrame:
    """Segments of each rolling log in reading order; a directory without any gives one null row."""
    catalog = file_catalog(log_files).filter(F.col("layout") == "rolling")
    segments = catalog.filter("is_segment").select(
        "event_log", "path", "segment_index", F.col("segment_order").cast("int")
    )
    empty = (
        catalog.groupBy("event_log")
        .agg(F.bool_or("is_segment").alias("has_segments"))
        .filter(~F.col("has_segments"))
        .select(
            "event_log",
            F.lit(None).cast("string").alias("path"),
            F.lit(None).cast("bigint").alias("segment_index"),
            F.lit(None).cast("int").alias("segment_order"),
        )
    )
    return segments.unionByName(empty)


def log_layouts(catalog: DataFrame) -> DataFrame:
    """One row per log: layout, codec, progress flag, segment count and the layout-level verdict.

    ``layout_problem`` is ``unsupported_codec``, ``no_segments`` or null.
    """
    segment = F.col("is_segment")
    logs = catalog.groupBy("event_log").agg(
        F.first("layout").alias("layout"),
        F.count_if(segment).alias("segments"),
        F.count_distinct(F.when(segment, F.col("codec"))).alias("codecs"),
        F.max(F.when(segment, F.col("codec"))).alias("any_codec"),
        # A single file is in progress by its own name, a rolling log by its status files.
        F.bool_or(F.col("in_progress") & ((F.col("layout") == "single") | ~segment)).alias("in_progress"),
        F.bool_or(segment & ~F.col("supported")).alias("unsupported"),
    )
    return logs.select(
        "event_log",
        "layout",
        F.when(F.col("codecs") > 1, F.lit("mixed")).otherwise(F.col("any_codec")).alias("codec"),
        "in_progress",
        "segments",
        F.when(F.col("unsupported"), F.lit("unsupported_codec"))
        .when(F.col("segments") == 0, F.lit("no_segments"))
        .alias("layout_problem"),
    )


def segment_offsets(catalog: DataFrame, log_lines: DataFrame) -> DataFrame:
    """For each readable segment, the number of lines of the log that come before it.

    Only ``path`` and ``line_number`` of the lines are read, so the scan skips
    the text column entirely.
    """
    readable = catalog.join(
        log_layouts(catalog).filter(F.col("layout_problem").isNull()).select("event_log"),
        "event_log",
        "left_semi",
    ).filter("is_segment")
    lengths = log_lines.groupBy("path").agg(F.max("line_number").alias("segment_lines"))
    before = (
        Window.partitionBy("event_log")
        .orderBy("segment_order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        readable.join(lengths, "path", "left")
        .select(
            "path",
            "event_log",
            "segment_order",
            F.coalesce(F.sum(F.coalesce("segment_lines", F.lit(0))).over(before), F.lit(0))
            .cast("bigint")
            .alias("offset"),
        )
    )


def number_parsed_lines(rows: DataFrame, catalog: DataFrame, lengths: DataFrame) -> DataFrame:
    """Parsed lines of readable logs, numbered through their whole log.

    ``rows`` holds ``path``, ``line_number`` within the file, ``bad``, ``kind``
    and ``event``; ``lengths`` holds each file's line count as ``line_number``.
    As in :func:`read_event_logs`, logs with a layout problem are left out.
    """
    offsets = F.broadcast(segment_offsets(catalog, lengths).select("path", "event_log", "offset"))
    number = (F.col("offset") + F.col("line_number")).alias("line_number")
    return rows.join(offsets, "path").select("event_log", number, "bad", "kind", "event")


def read_event_logs(log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """All lines of every readable log, tagged with the log and a global line number.

    Logs with an unsupported codec or without segments are left out.  Line
    numbers start at 1 and run on across segments in segment order, so a
    line's number says where it sits in the whole log.  The segment table is
    one short row per file, so it is broadcast and the text is never shuffled.
    """
    offsets = segment_offsets(file_catalog(log_files), log_lines)
    return log_lines.join(F.broadcast(offsets.select("path", "event_log", "offset")), "path").select(
        "event_log",
        (F.col("offset") + F.col("line_number")).alias("line_number"),
        "path",
        "line",
    )


def read_log_folder(spark: SparkSession, roots: list[str] | str) -> tuple[DataFrame, DataFrame]:
    """Read event logs stored as files under ``roots`` into ``(log_files, log_lines)``.

    The listing comes from the binary-file source with its content column
    pruned, so only metadata is fetched.  Lines come from the text source,
    which decompresses ``.gz`` and ``.zstd`` files by itself; files with
    unsupported codecs are listed but not read.  A line's number within its
    file is its position in its split plus the line count of the file's
    earlier splits, so line order survives however the file is split.
    """
    roots = [roots] if isinstance(roots, str) else list(roots)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(roots)
        .select(
            F.col("path"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
    )
    name = F.col("_metadata.file_name")
    # A filter on a file's name is applied to the listing, so unreadable files are never opened.
    raw = spark.read.option("recursiveFileLookup", "true").text(roots).filter(~codec_of(name).isin(*UNSUPPORTED_CODECS)).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    # Rows of one split are numbered consecutively by monotonically_increasing_id;
    # the split's first id and its line count place it within the file.
    splits = raw.groupBy("path", "split_start").agg(
        F.min("row_id").alias("first_id"), F.count("*").alias("split_lines")
    )
    earlier = (
        Window.partitionBy("path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = splits.withColumn(
        "lines_before", F.coalesce(F.sum("split_lines").over(earlier), F.lit(0))
    )
    lines = raw.join(splits, ["path", "split_start"]).select(
        "path",
        (F.col("lines_before") + F.col("row_id") - F.col("first_id") + 1).alias("line_number"),
        "line",
    )
    return listing, lines

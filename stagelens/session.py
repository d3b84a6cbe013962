"""Session helpers: a tuned builder, scoped settings and the shared work folder."""

from __future__ import annotations

import hashlib
import re
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job of the package is written for: adaptive execution with
# skew splitting, UTC time and no web UI.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "stagelens",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the package defaults, plus ``settings`` on top."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_SETTINGS, **(settings or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply runtime SQL settings for the duration of a block, then restore them.

    Adaptive execution reads its settings when an action runs, not when a
    DataFrame is built, so the action has to run inside the block.
    """
    saved: dict[str, str | None] = {}
    for key, value in settings.items():
        saved[key] = spark.conf.get(key, None)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Tables written there survive the loss of any executor, which is why the
    package stages intermediate results and outputs under it.  A session that
    runs in one process and names no folder gets a temporary one; on a cluster
    the setting is required.
    """
    # The configured root stays the same across applications, so stores and stream checkpoints
    # written under it are found again by the next run; the context's own checkpoint folder
    # (a fresh subfolder per application) is only the fallback.
    folder = (
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="stagelens-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the shared folder, for outputs that later runs overwrite."""
    return "/".join([shared_folder(spark), "stagelens", *parts])


def input_output_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The stable path of output ``name`` for the tables in ``tables_dir``; other inputs have other paths."""
    key = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return output_path(spark, name, key)


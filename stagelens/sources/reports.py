"""JSON-lines reports: findings with evidence, and run summaries.

Evidence maps are built with their keys in ascending order and null values
are written as ``null`` (fields and map entries alike), so a report line can be diffed and parsed back exactly.
Infinite ratios are written as the string ``"Infinity"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row of ``df`` to the folder ``path``, replacing earlier output."""
    as_json = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    df.select(as_json.alias("value")).write.mode("overwrite").text(path)


def export_findings(found: DataFrame, path: str) -> DataFrame:
    """Write findings (event_log, stage_id, code, evidence) as JSON lines and read them back.

    Returns ``event_log``, ``stage_id``, ``code`` and ``evidence_json``, the
    evidence object exactly as written.
    """
    write_json_lines(found.select("event_log", "stage_id", "code", "evidence"), path)
    lines = found.sparkSession.read.text(path)
    head = F.from_json("value", "event_log string, stage_id bigint, code string")
    return lines.select(
        head.alias("h"), F.get_json_object("value", "$.evidence").alias("evidence_json")
    ).select("h.event_log", "h.stage_id", "h.code", "evidence_json")

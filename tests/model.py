"""A brute-force, single-process model of the event-log analysis, used as a test oracle.

It follows the documented semantics line by line with plain Python objects,
so it is slow but easy to check by eye.
"""

from __future__ import annotations

import json
import math
import re
import statistics
from collections import defaultdict

TASK_END = "SparkListenerTaskEnd"
SUBMITTED = "SparkListenerStageSubmitted"
COMPLETED = "SparkListenerStageCompleted"


def to_int(value, default):
    if value is None:
        return default
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, (int, float)):
        return int(value)
    try:
        return int(value)
    except (TypeError, ValueError):
        try:
            return int(float(value))
        except (TypeError, ValueError):
            return default


def codec(name: str) -> str:
    suffix = name.rsplit(".", 1)[1].lower() if "." in name else ""
    return {"gz": "gz", "zstd": "zstd", "zst": "zstd", "lz4": "lz4", "snappy": "snappy"}.get(suffix, "plain")


def place(path: str):
    m = re.match(r"^(.*/eventlog_v2_[^/]*)/([^/]+)$", path)
    if m:
        name = m.group(2)
        return m.group(1), "rolling", name, name.startswith("events_")
    return path, "single", path.rsplit("/", 1)[-1], True


def segment_index(name: str) -> int:
    m = re.match(r"^events_(\d+)_", name)
    return int(m.group(1)) if m else 0


def logs(files):
    """event_log -> dict(layout, segments=[paths in order], problem)."""
    out = {}
    for f in files:
        log, layout, name, seg = place(f["path"])
        entry = out.setdefault(log, {"layout": layout, "segments": [], "codecs": []})
        if seg:
            entry["segments"].append((segment_index(name) if layout == "rolling" else 0, name, f["path"]))
            entry["codecs"].append(codec(name))
    for entry in out.values():
        entry["segments"] = [p for _, _, p in sorted(entry["segments"])]
        if any(c in ("lz4", "snappy") for c in entry["codecs"]):
            entry["problem"] = "unsupported_codec"
        elif not entry["segments"]:
            entry["problem"] = "no_segments"
        else:
            entry["problem"] = None
    return out


def ordered_lines(files, lines):
    """event_log -> list of (global line number, text)."""
    by_path = defaultdict(dict)
    for row in lines:
        by_path[row["path"]][row["line_number"]] = row["line"]
    out = {}
    for log, entry in logs(files).items():
        if entry["problem"]:
            continue
        rows, offset = [], 0
        for path in entry["segments"]:
            numbered = by_path.get(path, {})
            for n, text in sorted(numbered.items()):
                rows.append((offset + n, text))
            offset += max(numbered, default=0)
        out[log] = rows
    return out


def is_object(text: str):
    try:
        value = json.loads(text.strip())
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def analyze(files, lines):
    """Everything the tests compare, from raw listing and lines."""
    result = {"audit": {}, "quarantine": {}, "latest": {}, "states": {}, "chosen": {}, "tasks": {}}
    for log, entry in logs(files).items():
        if entry["problem"]:
            result["quarantine"][log] = (entry["problem"], None)
    for log, rows in ordered_lines(files, lines).items():
        nonblank = [(n, t) for n, t in rows if t.strip()]
        last = max((n for n, _ in nonblank), default=None)
        events, bad = [], []
        for n, text in nonblank:
            event = is_object(text)
            if event is None:
                bad.append(n)
                result["audit"][(log, n)] = "truncated" if n == last else "corrupt"
            else:
                events.append((n, event))
        corrupt = [n for n in bad if n != last]
        if corrupt:
            result["quarantine"][log] = ("corrupt", min(corrupt))
            continue
        if bad:
            result["quarantine"][log] = ("truncated", bad[0])
        latest, names, statuses = {}, {}, {}
        for n, e in events:
            kind = e.get("Event")
            if kind in (SUBMITTED, COMPLETED):
                info = e.get("Stage Info") or {}
                sid = to_int(info.get("Stage ID"), None)
                sid = sid if sid is not None else to_int(e.get("Stage ID"), -1)
                att = to_int(info.get("Stage Attempt ID"), None)
                att = att if att is not None else to_int(e.get("Stage Attempt ID"), 0)
                key = (sid, att)
                if kind == SUBMITTED:
                    statuses[key] = (n, "incomplete")
                    if info.get("Stage Name") is not None:
                        names[key] = info.get("Stage Name")
                else:
                    reason = info.get("Failure Reason")
                    statuses[key] = (n, "completed" if reason in (None, "") else "failed")
            elif kind == TASK_END:
                info = e.get("Task Info") or {}
                metrics = e.get("Task Metrics") or {}
                sid = to_int(e.get("Stage ID"), -1)
                att = to_int(e.get("Stage Attempt ID"), 0)
                tid = to_int(info.get("Task ID"), -1)
                idx = to_int(info.get("Index"), -1)
                attempt = to_int(info.get("Attempt"), 0)
                reason = (e.get("Task End Reason") or {}).get("Reason")
                ok = reason == "Success" and info.get("Failed") is not True and info.get("Killed") is not True
                if not ok or sid < 0 or tid < 0 or idx < 0:
                    continue
                launch = to_int(info.get("Launch Time"), 0)
                finish = to_int(info.get("Finish Time"), 0) or launch

                def m(section, field):
                    block = metrics.get(section) if section else metrics
                    return to_int((block or {}).get(field), 0)

                task = {
                    "task_id": tid,
                    "attempt": attempt,
                    "duration_ms": max(0, finish - launch),
                    "executor_run_time_ms": m(None, "Executor Run Time"),
                    "jvm_gc_time_ms": m(None, "JVM GC Time"),
                    "shuffle_read_bytes": m("Shuffle Read Metrics", "Remote Bytes Read")
                    + m("Shuffle Read Metrics", "Local Bytes Read"),
                    "shuffle_read_records": m("Shuffle Read Metrics", "Total Records Read"),
                    "shuffle_write_bytes": m("Shuffle Write Metrics", "Shuffle Bytes Written"),
                    "spill_memory_bytes": m(None, "Memory Bytes Spilled"),
                    "spill_disk_bytes": m(None, "Disk Bytes Spilled"),
                    "input_bytes": m("Input Metrics", "Bytes Read"),
                    "input_records": m("Input Metrics", "Records Read"),
                }
                key = (sid, att, idx)
                prev = latest.get(key)
                if prev is None or (attempt, n) > (prev[0]["attempt"], prev[1]):
                    latest[key] = (task, n)
        counts = defaultdict(int)
        for (sid, att, idx), (task, _) in latest.items():
            result["latest"][(log, sid, att, idx)] = task
            counts[(sid, att)] += 1
        universe = set(statuses) | set(counts)
        for key in universe:
            name = names.get(key, f"stage-{key[0]}")
            status = statuses[key][1] if key in statuses else "incomplete"
            result["states"][(log,) + key] = (name, status, counts.get(key, 0))
        priority = {"completed": 2, "incomplete": 1, "failed": 0}
        by_stage = defaultdict(list)
        for (sid, att) in universe:
            name, status, n = result["states"][(log, sid, att)]
            if n > 0 or status == "incomplete":
                by_stage[sid].append((priority[status], att, name, status, n))
        for sid, options in by_stage.items():
            _, att, name, status, n = max(options)
            result["chosen"][(log, sid)] = (att, name, status, n)
            result["tasks"][(log, sid)] = [
                task for (s, a, _), (task, _) in latest.items() if s == sid and a == att
            ]
    return result


def profile(tasks):
    """Unrounded stage figures of one stage's task list."""
    n = len(tasks)
    durations = sorted(t["duration_ms"] for t in tasks)
    median = statistics.median(durations)
    p95 = statistics.quantiles(durations, n=20, method="inclusive")[18] if n >= 20 else None
    total_b = sum(t["shuffle_read_bytes"] for t in tasks)
    total_r = sum(t["shuffle_read_records"] for t in tasks)
    total_in = sum(t["input_bytes"] for t in tasks)
    total_run = sum(t["executor_run_time_ms"] for t in tasks)
    total_gc = sum(t["jvm_gc_time_ms"] for t in tasks)
    spill = sum(t["spill_memory_bytes"] + t["spill_disk_bytes"] for t in tasks)
    byte_share = max(t["shuffle_read_bytes"] for t in tasks) / total_b if total_b else 0.0
    record_share = max(t["shuffle_read_records"] for t in tasks) / total_r if total_r else 0.0
    slowest = min(tasks, key=lambda t: (-t["duration_ms"], t["task_id"]))

    def gc(t):
        return t["jvm_gc_time_ms"] / t["executor_run_time_ms"] if t["executor_run_time_ms"] else 0.0

    return {
        "task_count": n,
        "shuffle_read_bytes": total_b,
        "shuffle_read_records": total_r,
        "input_bytes": total_in,
        "executor_run_time_ms": total_run,
        "jvm_gc_time_ms": total_gc,
        "spill_bytes": spill,
        "median_ms": float(median),
        "p95_ms": p95,
        "max_ms": float(durations[-1]),
        "max_to_median": durations[-1] / median if median else math.inf,
        "byte_share": byte_share,
        "byte_vs_uniform": byte_share / (1.0 / n),
        "record_share": record_share,
        "record_vs_uniform": record_share / (1.0 / n),
        "spill_share": spill / (total_in + total_b) if (total_in + total_b) else 0.0,
        "stage_gc_share": total_gc / total_run if total_run else 0.0,
        "slowest_task_gc_share": gc(slowest),
        "worst_task_gc_share": max(gc(t) for t in tasks),
    }


def codes(p, m=3.0, b=2.5, r=2.5, s=0.10, g=0.20):
    """Fired codes of one profile, in report order."""
    if p["task_count"] < 2:
        return []
    out = []
    if (
        (p["shuffle_read_bytes"] > 0 or p["shuffle_read_records"] > 0)
        and p["max_to_median"] >= m
        and (p["byte_vs_uniform"] >= b or p["record_vs_uniform"] >= r)
    ):
        out.append("DATA_SKEW")
    if p["slowest_task_gc_share"] >= g:
        out.append("GC_PRESSURE")
    if p["spill_bytes"] > 0 and p["spill_share"] >= s:
        out.append("SPILL_PRESSURE")
    return out

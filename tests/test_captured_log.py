"""A real event log of our own skewed join, captured and then diagnosed by the analyzer."""

import subprocess
import sys
import tempfile
from pathlib import Path

import pytest

from stagelens.operators import profile
from stagelens.plans.analysis import EventLogAnalysis
from stagelens.sources.logs import read_log_folder

SCRIPT = Path(__file__).with_name("capture_join_log.py")


def capture(mode: str) -> str:
    events = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/result"
    subprocess.run([sys.executable, str(SCRIPT), mode, events, out], check=True, timeout=600,
                   stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL)
    return events


@pytest.fixture(scope="module")
def heaviest(spark):
    found = {}
    for mode in ("baseline", "salted"):
        files, lines = read_log_folder(spark, capture(mode))
        a = EventLogAnalysis(files, lines)
        stage = profile.heaviest_shuffle_stage(a.profile, a.chosen).first()
        prof = a.profile.filter(f"stage_id = {stage.stage_id}").first()
        codes = a.codes.filter(f"stage_id = {stage.stage_id}").first().codes
        found[mode] = (prof, list(codes))
    return found


def test_baseline_join_is_diagnosed_as_skewed(heaviest):
    prof, codes = heaviest["baseline"]
    assert prof.task_count == 32
    assert "DATA_SKEW" in codes
    # Key 0 (800,002 fact rows and its dimension row) and the keys hashed beside it give one task
    # 809,447 of the 1,100,000 shuffled records.
    assert prof.record_share == pytest.approx(809_447 / 1_100_000, abs=1e-9)
    assert prof.max_task_shuffle_read_records == 809_447
    assert prof.record_vs_uniform > 20
    assert prof.byte_vs_uniform > 15


def test_salting_spreads_the_hot_key(heaviest):
    base, _ = heaviest["baseline"]
    salted, codes = heaviest["salted"]
    # 16 salt slices hashed into 32 partitions still collide, so the gain is about fourfold.
    assert salted.record_share < base.record_share / 3
    assert salted.byte_share < base.byte_share / 3

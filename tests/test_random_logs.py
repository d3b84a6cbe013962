"""Randomly generated fleets of made-up event logs, checked against the brute-force model."""

import random

import pytest

from tests.test_logs import FILES_SCHEMA, LINES_SCHEMA, compare_with_model, stage_event, task_end


def random_fleet(seed: int):
    """Made-up logs with retries, failures, stage events in any order, rolling segments and bad lines."""
    rng = random.Random(seed)
    files, lines = [], []
    for app in range(rng.randint(3, 6)):
        events = []
        for stage in range(rng.randint(1, 4)):
            for stage_attempt in range(rng.randint(1, 2)):
                if rng.random() < 0.8:
                    events.append(stage_event("Submitted", stage, stage_attempt,
                                              name=rng.choice([None, f"s{stage}", f"s{stage} again"])))
                for index in range(rng.randint(0, 25)):
                    for attempt in range(rng.randint(1, 3)):
                        events.append(task_end(
                            stage, index, attempt=rng.choice([attempt, 0]), stage_attempt=stage_attempt,
                            task_id=rng.randint(0, 10_000),
                            reason=rng.choice(["Success"] * 6 + [None, "FetchFailed"]),
                            failed=rng.random() < 0.1, killed=rng.random() < 0.05,
                            launch=rng.randint(0, 1000), finish=rng.choice([0, rng.randint(500, 90_000)]),
                            gc=rng.randint(0, 3000), run=rng.randint(0, 9000),
                            remote=rng.randint(0, 10**7), local=rng.randint(0, 10**6),
                            records=rng.randint(0, 10**5),
                        ))
                if rng.random() < 0.7:
                    events.append(stage_event("Completed", stage, stage_attempt,
                                              failure=rng.choice([None, None, "", "lost executor"])))
        rng.shuffle(events)
        events = [e for e in events for _ in range(2 if rng.random() < 0.05 else 1)]
        events.insert(rng.randint(0, len(events)), rng.choice(["", "  ", "\t"]))
        roll = rng.random()
        if roll < 0.15:
            events.insert(rng.randint(0, len(events) - 1), rng.choice(["[]", "null", "{\"Event\":", "7"]))
        elif roll < 0.3:
            events.append('{"Event":"SparkListenerTaskEnd","Stage ID":0,"Task')
        if rng.random() < 0.5:
            cut = rng.randint(0, len(events))
            parts = [(f"/fleet/eventlog_v2_app-{seed}-{app}/events_{n}_app", chunk)
                     for n, chunk in ((1, events[:cut]), (rng.choice([2, 11]), events[cut:]))]
            files.append((f"/fleet/eventlog_v2_app-{seed}-{app}/appstatus_app", 0, None))
        else:
            parts = [(f"/fleet/app-{seed}-{app}", events)]
        for path, chunk in parts:
            files.append((path, 10, None))
            lines.extend((path, i + 1, text) for i, text in enumerate(chunk))
    return files, lines


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_random_fleet_matches_model(spark, seed):
    files, lines = random_fleet(seed)
    compare_with_model(
        spark,
        spark.createDataFrame(files, FILES_SCHEMA),
        spark.createDataFrame(lines, LINES_SCHEMA),
        [dict(path=p) for p, _, _ in files],
        [dict(path=p, line_number=n, line=t) for p, n, t in lines],
    )


def test_generator_covers_the_awkward_cases():
    from tests import model

    seen = set()
    for seed in (1, 2, 3, 4):
        files, lines = random_fleet(seed)
        found = model.analyze([dict(path=p) for p, _, _ in files],
                              [dict(path=p, line_number=n, line=t) for p, n, t in lines])
        seen |= {reason for reason, _ in found["quarantine"].values()}
        seen |= {"failed_chosen" for v in found["chosen"].values() if v[2] == "failed"}
        seen |= {"rolling" for p, _, _ in files if "/eventlog_v2_" in p}
        seen |= {"finding" for t in found["tasks"].values() if t and model.codes(model.profile(t))}
    assert {"corrupt", "truncated", "failed_chosen", "rolling", "finding"} <= seen

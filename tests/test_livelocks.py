import random

import pytest

from fleetlens.operators.detect import checkpoints, stalls_from_checkpoints

T0 = 1_800_000_000_000


def plain_search(ticks):
    """Stalls of one robot's (ts, d, state, goal) rows, found tick by tick."""
    smallest = {}
    for ts, d, state, goal in ticks:
        if d is not None:
            row = (d, state is not None, state or "", goal is not None, goal or "")
            smallest[ts] = min(smallest.get(ts, row), row)
    anchor = before = start = None
    found, done, seen = [], False, []
    for ts in sorted(smallest):
        d, _, state, known, goal = smallest[ts]
        gap = before is None or ts - before > 90_000
        before = ts
        if gap:
            start = None
        if gap or (known, goal) != anchor[2]:
            anchor = (ts, d, (known, goal))
            continue
        if ts - anchor[0] < 10_000:
            continue
        if state == "moving" and anchor[1] - d < 0.5:
            if start is None:
                start, done, seen = anchor[0], False, []
            seen.append(d)
            if not done and ts - start >= 60_000:
                found.append((start, ts, min(seen), max(seen), len(seen)))
                done = True
        else:
            start = None
        anchor = (ts, d, (known, goal))
    return found


def made_up_ticks(seed):
    rng = random.Random(seed)
    ts, d, goal, state, out = T0 + rng.randrange(3_600_000), 50.0, "A", "moving", []
    for _ in range(1500):
        ts += rng.choice((0, 700, 1000, 1000, 5000, 9999, 10_000)) if rng.random() > 0.004 else rng.choice((89_000, 90_000, 90_001, 400_000))
        if rng.random() < 0.02:
            goal = rng.choice(("A", "B", None))
        if rng.random() < 0.02:
            state = rng.choice(("moving", "moving", "moving", "blocked", None))
        d += rng.choice((0.0, 0.0, 0.0, 0.01, -0.02, -0.3 if rng.random() < 0.1 else 0.0))
        out.append((ts, d if rng.random() > 0.01 else None, state, goal))
    return out


@pytest.mark.parametrize("chunk_ms", [100_000, 3_600_000])
def test_stalls_equal_a_plain_search(spark, chunk_ms):
    robots = {("r1", "R1"): 1, ("r1", "R2"): 2, (None, "R1"): 3, ("", "R1"): 4}
    ticks = {key: made_up_ticks(seed) for key, seed in robots.items()}
    # a robot that never gets closer, over many chunks
    ticks["r2", "R9"] = [(T0 + 1000 * i, 5.0, "moving", "A") for i in range(9000)]
    rows = [(*key, *t) for key, ts in ticks.items() for t in ts]
    random.Random(5).shuffle(rows)
    df = spark.createDataFrame(rows, "run_id string, robot_id string, ts long, d double, task_state string, goal_node string")
    got = stalls_from_checkpoints(checkpoints(df, chunk_ms)).selectExpr(
        "run_id", "robot_id", "unix_millis(window_start)", "unix_millis(window_end)", "min_dist", "max_dist", "n_msgs"
    )
    want = [(*key, *stall) for key, ts in ticks.items() for stall in plain_search(ts)]
    assert len(want) > 10
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_no_ticks_give_no_stalls(spark):
    df = spark.createDataFrame([], "run_id string, robot_id string, ts long, d double, task_state string, goal_node string")
    assert stalls_from_checkpoints(checkpoints(df)).count() == 0

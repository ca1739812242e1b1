import random
from datetime import datetime, timedelta

from fareflow.operators.sessions import gap_sessions, merged_sessions


def _brute(events, gap):
    out = []
    by_key = {}
    for k, t in events:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start = last = ts[0]
        n = 1
        for t in ts[1:]:
            if t - last > gap:
                out.append((k, start, last + gap, n))
                start, n = t, 0
            last = t
            n += 1
        out.append((k, start, last + gap, n))
    return sorted(out, key=repr)


def test_sessions_match_a_sequential_scan(spark):
    rnd = random.Random(7)
    base = datetime(2024, 3, 9, 22, 0)
    events = []
    for k in (1, 2, None, 3):
        t = base
        for _ in range(300):
            # Gaps around the 10-minute edge, repeats and long pauses across hour buckets.
            t += rnd.choice([timedelta(0), timedelta(minutes=10), timedelta(minutes=10, microseconds=1),
                             timedelta(seconds=rnd.randint(1, 900)), timedelta(hours=rnd.randint(1, 30))])
            events.append((k, t))
    rnd.shuffle(events)
    df = spark.createDataFrame(events, "PULocationID long, t timestamp_ntz")
    got = sorted((tuple(r) for r in gap_sessions(df, "PULocationID", "t", 10).collect()), key=repr)
    assert got == _brute(events, timedelta(minutes=10))


def test_equal_times_join_and_a_single_event_is_one_session(spark):
    t = datetime(2024, 1, 1, 23, 55)
    events = [(5, t), (5, t), (5, t + timedelta(minutes=10)), (6, t)]
    df = spark.createDataFrame(events, "PULocationID long, t timestamp_ntz")
    got = sorted(tuple(r) for r in gap_sessions(df, "PULocationID", "t").collect())
    assert got == [(5, t, t + timedelta(minutes=20), 3), (6, t, t + timedelta(minutes=10), 1)]


def test_merged_sessions_of_parts_equal_those_of_all_events(spark):
    rnd = random.Random(9)
    base = datetime(2024, 3, 9, 22, 0)
    # Times on a five-minute grid, so that many gaps are exactly ten minutes.
    events = [(rnd.choice([1, 2, None]), base + timedelta(minutes=5 * rnd.randrange(900))) for _ in range(500)]
    merged = None
    for part in (events[:200], events[200:210], events[210:]):
        own = gap_sessions(spark.createDataFrame(part, "k long, t timestamp_ntz"), "k", "t", 10)
        merged = own if merged is None else merged_sessions(merged.union(own), "k")
    assert sorted((tuple(r) for r in merged.collect()), key=repr) == _brute(events, timedelta(minutes=10))

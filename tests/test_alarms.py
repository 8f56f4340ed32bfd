"""Alarms for missing files. All arrivals are made up for the tests."""

import datetime as dt
import random

import pandas as pd

from lakes import make_lake
from tillroll.schemas import LANDING_FILES_SCHEMA
from tillroll.streaming.alarms import LABELS, expected_file, replay_alarms, watched

FIRST = dt.date(2026, 3, 2)


def _path(feed, day):
    return f"{day}/{feed}/{feed}_{day:%Y%m%d}.csv"


def _arrivals(days=12):
    rng, rows = random.Random(5), []
    for k in range(days):
        day = FIRST + dt.timedelta(days=k)
        for feed in LABELS:
            hours = rng.choice([6, 12.5, 12.51, 15, 40, None])
            if hours is not None:
                at = dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=hours)
                rows += [(_path(feed, day), feed, day, at)] * rng.choice([1, 1, 2])
        rows.append((f"{day}/Store/Store copy.csv", "Store", day, dt.datetime.combine(day, dt.time(7))))
    return sorted(rows, key=lambda row: row[3])


def _expected(rows):
    known = [(at, *file) for path, _, _, at in rows if (file := expected_file(path))]
    first, end, alarms = min(known, key=lambda row: (row[0], row[2]))[2], max(row[3] for row in rows), set()
    day = first
    while (cutoff := dt.datetime.combine(day, dt.time(12, 30))) < end:
        for feed in LABELS:
            landed = [d for at, label, d in known if label == feed and at <= cutoff]
            if day not in landed:
                alarms.add((feed, day, cutoff, max(landed, default=None)))
        day += dt.timedelta(days=1)
    return alarms


def test_alarms_don_t_depend_on_batches_or_stops(spark):
    rows = _arrivals()
    for parts in (1, 5):
        lake = make_lake(spark)
        own = lake.own_landing_files()
        for k in range(parts):
            part = rows[k * len(rows) // parts : (k + 1) * len(rows) // parts]
            spark.createDataFrame(part, LANDING_FILES_SCHEMA).coalesce(1).write.mode("append").parquet(own)
            got = replay_alarms(lake).collect() if k != 2 else got
        assert len(got) == len(_expected(rows)) and {tuple(r) for r in got} == _expected(rows)


class _State:
    """Stands in for Spark's group state."""

    exists, hasTimedOut, wait = False, False, None

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutDuration(self, milliseconds):
        self.wait = milliseconds


def test_live_alarm_needs_no_arrival():
    now, state = dt.datetime(2026, 3, 2, 8), _State()
    update = watched(lambda: now)
    first = pd.DataFrame({"arrived_at": [pd.Timestamp(now)], "file_path": [_path("Store", FIRST)]})
    assert not list(update(("landing",), iter([first]), state)) and state.wait == 4.5 * 3600 * 1000 + 1000
    now, state.hasTimedOut = dt.datetime(2026, 3, 2, 12, 30, 1), True
    (alarms,) = update(("landing",), iter([]), state)
    assert set(alarms["feed"]) == {"Transactions", "Inventory", "Product"}
    assert not list(update(("landing",), iter([]), state))

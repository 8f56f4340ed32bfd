"""One alarm for each feed whose file of the day hasn't landed by 12:30, from the stream of arrivals."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillroll.plans.bronze import ARRIVAL_CUTOFF
from tillroll.schemas import FEEDS
from tillroll.session import business_time
from tillroll.streaming.files import arrivals_stream
from tillroll.streaming.silver import checkpoint_dir

ALARMS = "feed string, file_date date, alarm_at timestamp_ntz, latest_file_date date"
LABELS = [feed.file_label for feed in FEEDS.values()]
EXPECTED = re.compile(r"(\d{4}-\d{2}-\d{2})/(" + "|".join(LABELS) + r")/\2_(\d{8})\.csv", re.ASCII)


def expected_file(path: str) -> tuple[str, dt.date] | None:
    """The feed and date of a path that a feed is expected to deliver."""
    match = EXPECTED.fullmatch(path)
    if not match or match[1].replace("-", "") != match[3]:
        return None
    try:
        return match[2], dt.date.fromisoformat(match[1])
    except ValueError:
        return None


class Watch:
    """What has arrived, and the next day to judge."""

    def __init__(self, saved: str | None = None):
        known = json.loads(saved) if saved else {"next_day": None, "landed": {}, "latest": {}}
        self.next_day = dt.date.fromisoformat(known["next_day"]) if known["next_day"] else None
        self.landed = {label: set(days) for label, days in known["landed"].items()}
        self.latest = known["latest"]

    def saved(self) -> str:
        landed = {label: sorted(days) for label, days in self.landed.items()}
        return json.dumps({"next_day": self.next_day and self.next_day.isoformat(), "landed": landed, "latest": self.latest})

    def pass_time(self, now: dt.datetime) -> Iterator[tuple]:
        """Judge every day whose 12:30 lies before `now`."""
        while self.next_day and dt.datetime.combine(self.next_day, ARRIVAL_CUTOFF) < now:
            day = self.next_day
            for label in LABELS:
                if day.isoformat() not in self.landed.get(label, ()):
                    latest = self.latest.get(label)
                    yield label, day, dt.datetime.combine(day, ARRIVAL_CUTOFF), latest and dt.date.fromisoformat(latest)
            self.next_day = day + dt.timedelta(days=1)
            self.landed = {label: {d for d in days if d > day.isoformat()} for label, days in self.landed.items()}

    def arrive(self, files: list[tuple[str, dt.date]]) -> None:
        """Note files that arrived at one moment."""
        for label, day in files:
            self.landed.setdefault(label, set()).add(day.isoformat())
            self.latest[label] = max(self.latest.get(label, ""), day.isoformat())


def watched(clock: Callable[[], dt.datetime] | None):
    """The stateful function; with a `clock`, time also passes when nothing arrives."""

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        watch, alarms = Watch(state.get[0] if state.exists else None), []
        arrivals = [] if state.hasTimedOut else [row for batch in batches for row in zip(batch["arrived_at"], batch["file_path"])]
        for moment in sorted({at for at, _ in arrivals}):
            files = [file for at, path in arrivals if at == moment and (file := expected_file(path))]
            if watch.next_day is None and files:
                watch.next_day = min(day for _, day in files)
            alarms += watch.pass_time(moment.to_pydatetime())
            watch.arrive(files)
        if clock:
            now = clock()
            alarms += watch.pass_time(now)
            cutoff = dt.datetime.combine(watch.next_day or now.date(), ARRIVAL_CUTOFF)
            state.setTimeoutDuration(max(1000, int((cutoff - now).total_seconds() * 1000) + 1000))
        state.update((watch.saved(),))
        if alarms:
            yield pd.DataFrame(alarms, columns=["feed", "file_date", "alarm_at", "latest_file_date"])

    return update


def alarm_stream(lake, clock: Callable[[], dt.datetime] | None = business_time, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of alarms; each is raised when its time passes.

    The clock is the latest arrival and, with `clock`, also the wall clock, so that an alarm is
    raised on a day when nothing arrives at all.  All feeds share one state, since any arrival moves the
    time of all; a listing has a few rows a day.  It holds dates not judged yet, not the history.
    """
    arrivals = arrivals_stream(lake, max_files_per_trigger).select("file_path", "arrived_at", F.lit("landing").alias("area"))
    timeout = GroupStateTimeout.ProcessingTimeTimeout if clock else GroupStateTimeout.NoTimeout
    return arrivals.groupBy("area").applyInPandasWithState(watched(clock), ALARMS, "watch string", "append", timeout)


def replay_alarms(lake, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raise the alarms that all arrivals so far call for, and return every alarm ever raised.

    The sink and the checkpoint keep each alarm once, however often this is stopped and run again.
    """
    path = lake.table_dir("log", "missing_file_alarms")
    query = (
        alarm_stream(lake, None, max_files_per_trigger).writeStream.format("parquet").outputMode("append")
        .option("path", path).option("checkpointLocation", checkpoint_dir(lake, "missing-file-alarms"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return lake.spark.read.schema(ALARMS).parquet(path)

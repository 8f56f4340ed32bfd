"""Session helpers: the shared work folder and the job clock."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local session without one, a fresh local folder is set as the checkpoint
    directory; on a cluster the setting is required, since executors must share it.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tillroll-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, purpose: str = "lake") -> str:
    """A new, empty folder under the checkpoint root for one run's lake or staging data."""
    return f"{checkpoint_root(spark)}/tillroll/{purpose}-{uuid.uuid4().hex}"


def utc_now() -> dt.datetime:
    """Wall-clock UTC time without zone, the default job clock."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def business_time(utc: dt.datetime | None = None, zone: str | None = None) -> dt.datetime:
    """Wall-clock time in the business zone (default Asia/Kolkata) for a UTC time (default now).

    Run dates and file dates are business dates: 2026-07-20 18:30 UTC is already
    2026-07-21 in the business zone.
    """
    from zoneinfo import ZoneInfo

    from tillroll.schemas import BUSINESS_ZONE

    utc = utc or utc_now()
    return utc.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(zone or BUSINESS_ZONE)).replace(tzinfo=None)

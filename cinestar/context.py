"""Run context and shared storage locations.

A run stamps every table it writes with one load time and one user, so a
rerun with the same context rebuilds identical tables.  Intermediate data
goes to the shared folder the session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

OPEN_END = "9999-12-31 00:00:00"


@dataclass(frozen=True)
class RunContext:
    """Load time (UTC wall clock, ``YYYY-MM-DD HH:MM:SS[.ffffff]``) and user of one run."""

    run_ts: str
    user: str
    run_id: str = field(default_factory=lambda: f"run-{uuid.uuid4().hex[:12]}")

    @classmethod
    def now(cls, spark: SparkSession, user: str | None = None) -> "RunContext":
        ts = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        return cls(ts.isoformat(sep=" "), user or spark.sparkContext.sparkUser())

    def ts(self) -> Column:
        """The run time as a timestamp literal."""
        return F.lit(self.run_ts).cast("timestamp")

    def user_col(self) -> Column:
        return F.lit(self.user)


def shared_dir(spark: SparkSession) -> str:
    """Folder for intermediate tables: the session's checkpoint directory.

    The setting is read from the session.  Only a local-mode session without
    one gets a fresh temporary folder; a cluster must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="cinestar-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def lasting_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder that later sessions with the same ``spark.checkpoint.dir`` find again."""
    return "/".join([(spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)).rstrip("/"), *parts])


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path below the shared folder (nothing is created yet)."""
    return "/".join([shared_dir(spark), "cinestar", *parts])


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    return scratch_path(spark, f"{prefix}-{uuid.uuid4().hex[:12]}")

"""The title-state stream: late and repeated rows, and a restart equal to one uninterrupted run."""

import datetime as dt
import os

from cinestar.context import new_scratch_dir
from cinestar.streaming.title_state import SNAPSHOT_SCHEMA, run_title_state

FEB, MAR = dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1)


def _row(tconst, title, runtime, snap, received):
    return (tconst, "movie", title, title, "0", "2000", "\\N", runtime, "Drama", snap, received)


def _write(spark, rows, path, stamp):
    spark.createDataFrame(rows, SNAPSHOT_SCHEMA).coalesce(1).write.parquet(path)
    local = path.replace("file:", "")
    for f in os.listdir(local):
        os.utime(os.path.join(local, f), (stamp, stamp))


def _feed(spark, root, batches):
    for i, rows in enumerate(batches):
        _write(spark, rows, f"{root}/feed-src/b{i}", 1_700_000_000 + i)
    return [f"{root}/feed-src/b{i}" for i in range(len(batches))]


BATCHES = [
    [_row("tt1", "old", "90", FEB, FEB), _row("tt2", "b", "80", FEB, FEB), (None,) + _row("x", "y", "1", FEB, FEB)[1:]],
    [_row("tt1", "new", "95", MAR, MAR), _row("tt1", "new", "95", MAR, MAR)],
    [_row("tt1", "late", "99", FEB, dt.datetime(2026, 3, 2)), _row("tt2", "a", "80", FEB, MAR)],
]


def _state(rows):
    return {r.tconst: (r.primaryTitle, r.runtimeMinutes, r.snapshot_ts) for r in rows}


def test_stream_restart_equals_uninterrupted(spark):
    want = {"tt1": ("New", 95, MAR), "tt2": ("A", 80, FEB)}
    root = new_scratch_dir(spark, "test-stream").replace("file:", "")
    # Uninterrupted run over all files.
    os.makedirs(f"{root}/all")
    for i, rows in enumerate(BATCHES):
        _write(spark, rows, f"{root}/all-src/b{i}", 1_700_000_000 + i)
        for f in os.listdir(f"{root}/all-src/b{i}"):
            if f.endswith(".parquet"):
                os.link(f"{root}/all-src/b{i}/{f}", f"{root}/all/{i:03d}-{f}")
    assert _state(run_title_state(spark, f"{root}/all", f"{root}/work-all").collect()) == want
    # Stop after the first file, restart with the rest.
    os.makedirs(f"{root}/part")
    for i, rows in enumerate(BATCHES):
        for f in os.listdir(f"{root}/all-src/b{i}"):
            if f.endswith(".parquet"):
                os.link(f"{root}/all-src/b{i}/{f}", f"{root}/part/{i:03d}-{f}")
        got = run_title_state(spark, f"{root}/part", f"{root}/work-part")
    assert _state(got.collect()) == want


def test_many_small_files_share_a_batch(spark):
    root = new_scratch_dir(spark, "test-stream").replace("file:", "")
    spark.createDataFrame([r for rows in BATCHES for r in rows], SNAPSHOT_SCHEMA).repartition(6).write.parquet(f"{root}/feed")
    assert _state(run_title_state(spark, f"{root}/feed", f"{root}/work").collect()) == {"tt1": ("New", 95, MAR), "tt2": ("A", 80, FEB)}
    assert len([d for d in os.listdir(f"{root}/work/changes") if d.startswith("batch_id=")]) == 1

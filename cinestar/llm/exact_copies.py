"""Exact copies, found by merging sorted runs of text digests in a tree.

Each task of the first pass holds one run of digests.  In every round neighbouring runs
are merged: rows of ``FAN_IN`` runs meet in digest order, and of equal digests only the
smallest document id and the number of copies go on.  A round is spread over
ranges of the digest, so no task ever sees a whole run of a large corpus, and a group with a
third of all documents shrinks to one row per run before the first round.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.llm.chunks import text_or_empty
from cinestar.llm.numbering import numbered, stored
from cinestar.operators.lookup import HOT_SHARE, resolve_key_salted

FAN_IN = 8
RUN = "run int, digest binary, n_bytes bigint, keep_id bigint, group_size bigint"
RUN_SCHEMA = pa.schema([("run", pa.int32()), ("digest", pa.binary()), ("n_bytes", pa.int64()),
                        ("keep_id", pa.int64()), ("group_size", pa.int64())])


def merge_equal(batches):
    """Fold neighbouring rows with the same run, digest and length; rows come sorted by all columns.

    The first row of a stretch has the smallest id.  Length is compared besides the digest, so a
    digest shared by texts of different length would not join them.
    """
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch]).cast(RUN_SCHEMA)
        table = table if held is None else pa.concat_tables([held, table]).combine_chunks()
        run, size = table["run"].to_numpy(), table["n_bytes"].to_numpy()
        digest = np.array(table["digest"].to_pylist(), dtype=object)
        first = np.flatnonzero(np.r_[True, (run[1:] != run[:-1]) | (digest[1:] != digest[:-1]) | (size[1:] != size[:-1])])
        folded = table.take(pa.array(first)).set_column(
            4, RUN_SCHEMA.field(4), pa.array(np.add.reduceat(table["group_size"].to_numpy(), first)))
        held = folded.slice(len(first) - 1)
        yield from folded.slice(0, len(first) - 1).combine_chunks().to_batches()
    if held is not None:
        yield from held.combine_chunks().to_batches()


def merge_runs(runs: DataFrame, n_runs: int) -> DataFrame:
    """One row per digest from ``n_runs`` runs, merged ``FAN_IN`` at a time."""
    while True:
        runs = (runs.repartition("run", "digest").sortWithinPartitions("run", "digest", "n_bytes", "keep_id")
                .mapInArrow(merge_equal, RUN))
        if n_runs <= 1:
            return runs.drop("run")
        n_runs = -(-n_runs // FAN_IN)
        runs = runs.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))


def mark_copies(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for each row of ``docs``.

    Texts are equal when they are identical after each run of ASCII white space became one space;
    NULL counts as empty.  The smallest ``doc_id`` of a group stays (``kept``); should that very id
    repeat, all its rows are marked as kept.  ``text_sha256`` is the hex digest of the normalised text.
    """
    plain = F.regexp_replace(text_or_empty(text), "[ \\t-\\r]+", " ")
    rows = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.unhex(F.sha2(plain, 256)).alias("digest"),
                              F.octet_length(plain).cast("bigint").alias("n_bytes"),
                              F.spark_partition_id().alias("run")), "digests")
    n_runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    runs = rows.groupBy("run", "digest", "n_bytes").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = stored(merge_runs(runs, n_runs), "copy-groups")
    hot = groups.filter(F.col("group_size") > HOT_SHARE * groups.agg(F.sum("group_size")).scalar())
    found = resolve_key_salted(
        rows, groups.select("digest", F.struct("keep_id", "group_size").alias("group")), "digest", "digest", "group",
        hot=hot.select(F.col("digest").alias("__hot")))
    return found.select("doc_id", "group.keep_id", "group.group_size",
                        F.col("doc_id").eqNullSafe(F.col("group.keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, the one with the smallest id; a NULL id comes after all others."""
    rows = numbered(docs)
    kept = mark_copies(rows.withColumn("doc_id", F.col("__row"))).filter("kept").select(F.col("doc_id").alias("__row"))
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)

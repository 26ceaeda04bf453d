"""Reports against brute-force versions and hand-computed answers on small made-up rows."""

import itertools
import random
import re
from cinestar.sources.raw import read_csv, write_csv


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_code_files_keep_every_value(spark, tmp_path):
    # Made-up codes with characters that a comma-separated file could change.
    rows = [("na", 'a "b", c'), ("aa", "back\\slash"), ("bb", " Å, é "), ("cc", "two\nlines"), ("dd", '\\"'), ("0", "1")]
    for _ in range(2):  # the second time replaces the file
        write_csv(spark.createDataFrame(rows, "code string, name string"), f"{tmp_path}/codes.csv")
    assert (tmp_path / "codes.csv").read_text(encoding="utf-8").startswith('"code","name"')
    got = read_csv(spark, f"{tmp_path}/codes.csv", ["code", "name"], multi_line=True).collect()
    assert sorted(map(tuple, got)) == sorted(rows)

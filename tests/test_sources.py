"""Delimited-text readers: quoting off for TSV, NULL markers, gzip fallback, all-text columns."""

import gzip
import os

from cinestar.context import new_scratch_dir
from cinestar.sources.raw import read_csv, read_source, source_path

# Made-up rows for the test; the second has an unbalanced quote and the region NA.
TSV = ("titleId\tordering\ttitle\tregion\n"
       "tt1\t1\t\"Quoted start\tUS\n"
       "tt2\t2\tPlain\tNA\n"
       "tt3\t3\t\\N\t\\N\n")


def _folder(spark):
    root = new_scratch_dir(spark, "test-sources").replace("file:", "")
    os.makedirs(root)
    return root


def test_tsv_keeps_quotes_and_na(spark):
    root = _folder(spark)
    with open(f"{root}/title_akas.tsv", "w") as f:
        f.write(TSV)
    rows = read_source(spark, root, "title_akas", ["titleId", "ordering", "title", "region"], "tsv").collect()
    got = {r.titleId: (r.title, r.region) for r in rows}
    assert got == {"tt1": ('"Quoted start', "US"), "tt2": ("Plain", "NA"), "tt3": (None, None)}


def test_tsv_falls_back_to_gzip(spark):
    root = _folder(spark)
    with gzip.open(f"{root}/title_akas.tsv.gz", "wt") as f:
        f.write(TSV)
    assert source_path(root, "title_akas", "tsv").endswith(".tsv.gz")
    assert read_source(spark, root, "title_akas", ["titleId", "ordering", "title", "region"], "tsv").count() == 3


def test_csv_doubled_quotes(spark):
    root = _folder(spark)
    with open(f"{root}/codes.csv", "w") as f:
        f.write('LanguageCode,LanguageDescription\nen,"English, ""Modern"""\n')
    r = read_csv(spark, f"{root}/codes.csv", ["LanguageCode", "LanguageDescription"]).first()
    assert (r.LanguageCode, r.LanguageDescription) == ("en", 'English, "Modern"')

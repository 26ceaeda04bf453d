"""The catalogue built from tab-separated sources equals the one built from Parquet."""

import os

import pytest

from cinestar.context import RunContext, new_scratch_dir
from cinestar.plans.catalogue import Catalogue
from cinestar.plans.model import SOURCES


def _to_tsv(df) -> str:
    lines = ["\t".join(df.columns)]
    for row in df.collect():
        lines.append("\t".join("\\N" if v is None else v for v in row))
    return "\n".join(lines) + "\n"


@pytest.fixture(scope="module")
def tsv_dir(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    root = new_scratch_dir(spark, "test-tsv").replace("file:", "")
    os.makedirs(root)
    for name in SOURCES:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if any("\t" in (v or "") or "\n" in (v or "") for r in df.collect() for v in r):
            pytest.skip(f"{name} holds tabs or line breaks, which plain TSV cannot carry")
        with open(f"{root}/{name}.tsv", "w") as f:
            f.write(_to_tsv(df))
    os.symlink(f"{src}/code_pages.parquet", f"{root}/code_pages.parquet")
    return root


@pytest.mark.parametrize("table", ["dim_title", "dim_name", "dim_principals", "bridge_title_crew", "fact_episodes"])
def test_tsv_and_parquet_give_the_same_gold(spark, data_dir, tsv_dir, table):
    ctx = RunContext("2026-01-05 00:00:00", "tester", "run-tsv")
    a = Catalogue(spark, f"{data_dir}/sf0.001", ctx).gold(table)
    b = Catalogue(spark, tsv_dir, ctx, fmt="tsv").gold(table)
    assert sorted(a.collect()) == sorted(b.collect())

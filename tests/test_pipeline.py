"""The load pipeline: resumable runs, reject log written once per run, gates that stop on defects."""

import pytest
from pyspark.sql import functions as F
from cinestar.plans import quality as Q
from cinestar.plans.catalogue import Catalogue
from cinestar.plans.model import SOURCES


@pytest.fixture(scope="module")
def src(data_dir):
    return f"{data_dir}/sf0.001"


def test_integrity_and_foreign_keys_find_seeded_defects(spark, src):
    gold = Catalogue(spark, src).all_gold()
    clean_fk = {(r.child_table, r.child_column): r.orphan_rows for r in Q.foreign_key_checks(gold).collect()}
    assert set(clean_fk.values()) == {0}
    broken = dict(gold)
    extra = gold["bridge_title_genre"].limit(1).withColumn("GenreKey", F.lit(999999).cast("decimal(10,0)"))
    broken["bridge_title_genre"] = gold["bridge_title_genre"].unionByName(extra)
    fk = {(r.child_table, r.child_column): r.orphan_rows for r in Q.foreign_key_checks(broken).collect()}
    assert fk[("BRIDGE_TITLE_GENRE", "GenreKey")] == 1
    suite = {(r.table_name, r.check_name): r.value for r in Q.integrity_suite(broken).collect()}
    assert suite[("BRIDGE_TITLE_GENRE", "duplicate_keys")] == 1
    assert suite[("DIM_TITLE", "duplicate_keys")] == 0 and suite[("DIM_TITLE", "null_keys")] == 0

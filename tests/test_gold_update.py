"""Gold after later deliveries against gold built from the delivered sources alone."""

from cinestar.plans.catalogue import Catalogue
from cinestar.plans.gold_update import DELIVERED, gold_after_deliveries, newest_rows
from cinestar.plans.model import GOLD_TABLES


def test_updated_gold_has_the_rows_of_a_build_from_the_delivered_sources(spark, data_dir):
    cat = Catalogue(spark, f"{data_dir}/sf0.001")
    got = {r.table_name: r for r in gold_after_deliveries(cat).collect()}
    fresh = Catalogue(spark, cat.source_dir)
    for source, feed in DELIVERED.items():
        fresh.set_raw(source, newest_rows(cat.raw(source), cat.table(feed)))
    built = fresh.build_gold()
    for t in GOLD_TABLES:
        rows = got[t.name.upper()]
        assert rows.rows_before == cat.gold(t.name).count()
        if t.name == "dim_title":  # closed versions stay
            assert rows.rows_after > built[t.name].count() and rows.rekeyed == 0
        else:
            assert rows.rows_after == built[t.name].count()
    assert got["FACT_TITLE_RATINGS"].rekeyed > 0 and got["DIM_NAME"].rekeyed == 0


def test_an_id_gets_all_rows_of_its_newest_snapshot(spark):
    rows = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "3"), (None, "4")], "id string, v string")
    sent = spark.createDataFrame([("a", "5", 1), ("a", "6", 2), ("a", "7", 2), ("c", "\\N", 1), (None, "8", 2), ("\\N", "9", 2)],
                                 "id string, v string, snapshot_ts int")
    assert sorted(map(tuple, newest_rows(rows, sent).collect()), key=str) == sorted(
        [("a", "6"), ("a", "7"), ("b", "3"), (None, "4"), ("c", None)], key=str)

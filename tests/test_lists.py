"""List expansion: positions before dropping empty items, skipped Unknown lists, roles."""

from cinestar.operators.lists import explode_items, explode_positions, stack_roles


def test_positions_assigned_before_dropping_empty_items(spark):
    df = spark.createDataFrame([(1, "Drama,,Short"), (2, "Unknown"), (3, " Comedy , ")], "id int, g string")
    got = sorted((r.id, r.position, r.item) for r in explode_positions(df, "g").collect())
    assert got == [(1, 0, "Drama"), (1, 2, "Short"), (3, 0, "Comedy")]


def test_crew_items_drop_placeholders(spark):
    df = spark.createDataFrame([("t1", "nm1, Unknown,\\N,,nm2", "nm1")], "t string, d string, w string")
    stacked = stack_roles(df, {"d": 1, "w": 2}, ["t"], role="r", values="l")
    got = sorted((r.r, r.item) for r in explode_items(stacked, "l", "item", ("unknown", "\\N")).collect())
    assert got == [(1, "nm1"), (1, "nm2"), (2, "nm1")]

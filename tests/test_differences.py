"""Differences between two tables are found and located from fingerprints, on rows made up for the test."""

from cinestar.plans.differences import differing_ranges, fingerprints, range_of, table_differences

ROWS = [(f"tt{i}", f"v{i}", None if i % 3 else "x") for i in range(300)] + [(None, "a", None), (None, "b", "c")]
SCHEMA = "id string, value string, note string"


def _found(spark, one, other):
    a, b = ({"t": spark.createDataFrame(rows, SCHEMA)} for rows in (one, other))
    return {(r.id, r.stored_only, r.delivered_only) for r in table_differences(a, b).collect()}


def test_changed_lost_and_doubled_rows_are_located(spark):
    changed = [("tt7", "V7", None) if r[0] == "tt7" else r for r in ROWS]
    lost = [r for r in ROWS if r[0] != "tt9"]
    cases = [(changed, {("tt7", 1, 1)}), (lost, {("tt9", 1, 0)}), (ROWS + [ROWS[4]], {("tt4", 0, 1)}),
             (ROWS + [(None, "a", None)], {(None, 0, 1)}), (ROWS[::-1], set())]
    for other, want in cases:
        assert _found(spark, ROWS, other) == want
        assert _found(spark, other, ROWS) == {(i, b, a) for i, a, b in want}
    a, b = (fingerprints({"t": spark.createDataFrame(rows, SCHEMA)}) for rows in (ROWS, changed))
    where = spark.createDataFrame([("tt7",)], "id string").select(range_of("id")).first().range
    assert [r.range for r in differing_ranges(a, b).collect()] == [where]


def test_a_value_that_moves_to_another_column_is_a_difference(spark):
    assert _found(spark, [("tt1", "x", None)], [("tt1", None, "x")]) == {("tt1", 1, 1)}
    assert _found(spark, [], [("tt1", "x", None)]) == {("tt1", 0, 1)}
    assert _found(spark, [("tt1", "x", None)], []) == {("tt1", 1, 0)}

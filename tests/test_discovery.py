"""Joins and keys found in made-up tables, against brute force over all pairs and all sets of columns."""

import random
from itertools import combinations

from cinestar.plans import discovery
from cinestar.plans.discovery import containments, minimal_keys


def _brute_keys(name, columns, rows, share):
    rows = set(rows)
    found = {}
    for size in range(1, len(columns) + 1):
        for s in combinations(range(len(columns)), size):
            n = len({tuple(r[i] for i in s) for r in rows})
            if rows and n >= share * len(rows) and not any(set(k) <= set(s) for k in found):
                found[s] = n
    return {(name, ",".join(columns[i] for i in s), len(rows), n) for s, n in found.items()}


def test_minimal_keys_equal_brute_force(spark):
    rng = random.Random(2)
    columns = ["a", "b", "c", "d"]
    data = {"pair": [(str(i % 20), str(i // 20), "x", None) for i in range(200)],
            "single": [(str(i), str(i % 7), str(i // 7), rng.choice("uv")) for i in range(200)],
            "nearly": [(str(max(i, 2)), str(i % 2), None, str(i % 50)) for i in range(400)],
            "all": [tuple(rng.choice("pqrs") for _ in columns) for _ in range(300)],
            "one": [("k", None, None, "k")] * 3, "empty": []}
    tables = {n: spark.createDataFrame(rows + rows[:9], "a string, b string, c string, d string") for n, rows in data.items()}
    for share in (0.99, 0.8):
        want = set().union(*[_brute_keys(n, columns, rows, share) for n, rows in data.items()])
        assert set(minimal_keys(tables, share)) == want


def test_only_sets_near_the_wanted_share_are_counted_exactly(spark, monkeypatch):
    # "ab" tells 97% of the rows apart and "cd" all of them.
    rows = [(str(n // 200), str(n % 200), str(i // 150), str(i % 150)) for i in range(20_000) for n in [max(i, 600)]]
    table = spark.createDataFrame(rows, "a string, b string, c string, d string")
    counted, exact = [], discovery._distinct
    monkeypatch.setattr(discovery, "_distinct", lambda tables, sets: counted.extend(s for _, s in sets) or exact(tables, sets))
    for size in (discovery.SKETCH, 10_000):
        monkeypatch.setattr(discovery, "SKETCH", size)
        counted.clear()
        assert ("t", "c,d", 20_000, 20_000) in minimal_keys({"t": table})
        assert ("c", "d") in counted and (size == 10_000 or ("a", "b") not in counted)


def test_containments_equal_brute_force(spark):
    films = [("t1", "p1,p2", "None"), ("t2", " p2 ,,\\N", "t1"), (None, "p3", " x "), ("t2", "p2", "")]
    people = [("p1", "t1"), ("p2", "T2"), ("p9", None)]
    tables = {"films": spark.createDataFrame(films, "id string, crew string, note string"),
              "people": spark.createDataFrame(people, "id string, film string")}
    values = {"films.id": ["t1", "t2", "t2"], "films.crew": ["p1", "p2", "p2", "p3", "p2"], "films.note": ["t1", "x"],
              "people.id": ["p1", "p2", "p9"], "people.film": ["t1", "T2"]}
    want = {(a, b, len(set(x)), len(set(x) & set(y)), len(set(x) & set(y)) / len(set(x)), len(set(y)) / len(y))
            for a, x in values.items() for b, y in values.items() if a != b and set(x) & set(y)}
    assert {tuple(r) for r in containments(tables, [("films", "crew")]).collect()} == want


def test_columns_beyond_one_mask_are_told_apart(spark):
    wide = spark.createDataFrame([tuple(str(i % 65) for i in range(70))], ", ".join(f"c{i} string" for i in range(70)))
    got = {(r.child, r.parent) for r in containments({"w": wide}).collect()}
    assert got == {(f"w.c{a}", f"w.c{b}") for i in range(5) for a, b in ((i, i + 65), (i + 65, i))}

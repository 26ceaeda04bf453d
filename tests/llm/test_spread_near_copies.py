"""Near copies when one bucket holds more documents than one task compares."""

from itertools import combinations

from cinestar.llm import near_copies


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_groups_of_a_spread_bucket_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 8)
    monkeypatch.setattr(near_copies, "ANCHORS", 1)
    # Made-up texts: all share a passage; some are near copies in a large group, in pairs, or of nothing.
    passage = " ".join(f"p{i}" for i in range(60))
    own = [0] * 30 + [1, 1, 2, 2, 3, 3] + list(range(4, 30))
    texts = [f"{passage} {' '.join(f'own{kind}x{j}' for j in range(12 + kind * 3))} end{i} of {i}" for i, kind in enumerate(own)]
    group = list(range(len(texts)))
    sets = [shingles(t) for t in texts]
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert 5 < len(set(group)) < len(texts) - 30
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = near_copies.near_copy_groups(docs).select("doc_id", "component_id").collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == list(enumerate(group))

"""The algorithms behind the text operators, against brute force on made-up input."""

import random

import numpy as np
import pyarrow as pa

from cinestar.llm.byte_pairs import BytePairCodec, codec
from cinestar.llm.chunks import tokenizer_file
from cinestar.llm.components import components
from cinestar.llm.exact_copies import RUN_SCHEMA, merge_equal
from cinestar.llm.mixing import fit_budget
from cinestar.llm.near_copies import linked, small_set_keys
from cinestar.llm.neighbours import nearest_vectors
from cinestar.llm.shards import smallest_capacity
from cinestar.llm.shingles import shingle_set
from cinestar.llm.token_files import RangeCoder
from cinestar.llm.toxicity import fit_machine
from pyspark.sql import functions as F


def test_halving_anywhere_gives_the_librarys_tokens():
    whole = codec(tokenizer_file("byte_bpe_50k.tiktoken"))
    halved = BytePairCodec({w: r for r, w in whole.words.items()}, text_leaf=5, piece_leaf=3)
    pick = random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "'s", "'", "12", "!?", "é", "中文", "\x85", "aaaa", "==", "ing", "\x1c"]
    for _ in range(1500):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 40)))
        assert halved.encode(text).tolist() == whole.library.encode_ordinary(text)


def test_coded_blocks_decode_and_damage_is_noticed():
    ids = np.random.default_rng(1).zipf(1.3, 50_000) % 5000
    seen, counts = np.unique(ids, return_counts=True)
    coder = RangeCoder(seen, counts)
    packed = coder.pack(ids.astype("<u4"))
    assert (coder.unpack(len(ids), *packed) == ids).all()
    assert len(packed[2]) < 2 * len(ids)
    try:
        coder.unpack(len(ids), packed[0], packed[1], packed[2][:400] + b"\0\0\0\0" + packed[2][404:], packed[3])
    except ValueError:
        return
    raise AssertionError("damage went unnoticed")


def test_smallest_capacity(spark):
    sizes, shards = [7, 2, 5, 10, 8, 1, 4], 3
    column = F.array(*[F.struct(F.lit(n).cast("bigint").alias("bytes")) for n in sizes])

    def needed(capacity):
        used, held = 1, 0
        for n in sizes:
            used, held = (used, held + n) if held + n <= capacity else (used + 1, n)
        return used

    want = next(c for c in range(max(sizes), sum(sizes) + 1) if needed(c) <= shards)
    assert spark.range(1).select(smallest_capacity(column, F.lit(shards))).first()[0] == want


def test_merging_runs_keeps_the_smallest_id_across_batches():
    pick = random.Random(5)
    rows = sorted((pick.randint(0, 2), bytes([pick.randint(0, 5)]), 3, i, 1) for i in range(200))
    batches = (pa.RecordBatch.from_pylist([dict(zip(RUN_SCHEMA.names, r)) for r in rows[i:i + 7]], RUN_SCHEMA)
               for i in range(0, 200, 7))
    got = {(r["run"], r["digest"]): (r["keep_id"], r["group_size"]) for b in merge_equal(batches) for r in b.to_pylist()}
    keys = {r[:2] for r in rows}
    assert got == {k: (min(r[3] for r in rows if r[:2] == k), sum(r[:2] == k for r in rows)) for k in keys}


def test_links_connect_exactly_the_similar_sets():
    pick = np.random.default_rng(2)
    base = np.unique(pick.integers(0, 1 << 63, 300, dtype=np.uint64))
    sets = [np.unique(np.r_[base[pick.random(len(base)) > 0.02 * i], pick.integers(0, 1 << 63, 3 * i, dtype=np.uint64)])
            for i in range(12)]
    group = list(range(12))
    for i in range(12):
        for j in range(i):
            common = len(np.intersect1d(sets[i], sets[j]))
            if 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
                group = [group[j] if g == group[i] else g for g in group]
    found = list(range(12))
    for a, b in linked(np.arange(12), sets):
        found = [found[b] if g == found[a] else g for g in found]
    assert all((group[i] == group[j]) == (found[i] == found[j]) for i in range(12) for j in range(12))


def test_short_texts_are_linked_whatever_their_registers_say():
    # Made-up words whose few registers make the texts look less similar than they are.
    words = [f"w7785x{i}" for i in range(8)]
    assert linked(np.array([1, 2]), [shingle_set(" ".join(words)), shingle_set(" ".join(words[:7]))]) == [(2, 1)]


def test_similar_small_sets_always_share_a_bucket():
    random = np.random.default_rng(9)
    for _ in range(100_000):
        n = int(random.integers(1, 21))
        other = int(random.integers(-(-n * 75 // 100), n + 1))
        large = np.sort(random.integers(0, 1 << 63, n, dtype=np.uint64))
        small = np.sort(random.permutation(large)[:other])
        if other < 16:
            assert len(np.intersect1d(small_set_keys(large), small_set_keys(small), assume_unique=True))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(120, 119), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 121)}


def test_budget_is_met_to_the_word():
    assert fit_budget([3, 5, 9], [4, 3, 2], 26) and sum(n * t for n, t in zip([3, 5, 9], fit_budget([3, 5, 9], [4, 3, 2], 26))) == 26
    assert fit_budget([4], [5], 10) == [2] and fit_budget([], [], 5) == []


def test_nearest_vectors_with_copies_and_unusable_rows(spark):
    x = np.random.default_rng(4).standard_normal((150, 8)).round(3)
    x[40:80] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8)]
    got = nearest_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), 50).collect()
    for q in (0, 50, 100):
        away = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        want = [int(i) for i in np.lexsort((np.arange(150), away)) if i != q][:10]
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == want
    assert {r.query_id for r in got} == {0, 50, 100}


def test_one_huge_component_and_near_identical_vectors_keep_the_nearest(spark):
    random = np.random.default_rng(5)
    x = np.vstack([random.standard_normal((200, 8)), 1 + 1e-5 * random.standard_normal((200, 8))]).astype(np.float32)
    x[399, 3] = 3e38
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = nearest_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), 50).collect()
    for q in range(0, 400, 50):
        away = np.sqrt(((x.astype(float) - x[q]) ** 2).sum(axis=1))
        want = [int(i) for i in np.lexsort((np.arange(400), away)) if i != q][:10]
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == want


def test_a_query_with_a_negative_zero_finds_its_neighbours(spark):
    rows = [(0, [-0.0, 1.0]), (1, [0.0, 1.0]), (2, [-0.0, 3.0]), (3, [1.0, -0.0])]
    got = nearest_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), 2, 2).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in got) == [(0, 1, 1), (0, 2, 3), (2, 1, 0), (2, 2, 1)]


def test_toxicity_tolerates_inserted_characters():
    # Made-up insults among made-up words.
    pick = random.Random(6)
    words = ["".join(pick.choice(["ka", "lo", "mi", "ren", "su", "ta"]) for _ in range(3)) for _ in range(200)]
    texts = [" ".join(pick.choices(words, k=40)) + "." for _ in range(400)]
    bad = np.arange(400) % 4 == 0
    texts = [t + f" You {pick.choice(['zgrobfix', 'blurphead'])} go." if b else t for t, b in zip(texts, bad)]
    model = fit_machine(texts, bad)
    clean, plain, gapped = model.score([texts[1], "You zgrobfix.", "You zgr.obf.ix go."])
    assert clean < 0.3 < gapped <= plain

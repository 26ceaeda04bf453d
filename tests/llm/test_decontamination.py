"""Benchmark passages found in made-up texts, against a search of every window at every place."""

import hashlib
import random
import re

import pytest

from cinestar.llm.decontamination import contamination, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    own, hit, met = words(text), set(), set()
    for item_id, item in items:
        asked = words(item)
        size = min(10, len(asked))
        for w in {tuple(asked[i:i + size]) for i in range(len(asked) - size + 1)} if size else ():
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) == w:
                    hit |= set(range(i, i + size))
                    met |= {str(item_id)} - {"None"}
    return len(own), sorted(hit), sorted(met)


@pytest.fixture(scope="module")
def tables(spark):
    pick = random.Random(4)
    vocabulary = ["the", "of", "and", "a"] * 6 + [f"w{i}" for i in range(60)] + ["été", "中文", "x1"]

    def some(n):
        return " ".join(pick.choices(vocabulary, k=n))

    items = [(i, some(pick.choice([1, 2, 5, 9, 10, 11, 30]))) for i in range(40) if i != 3]
    items = [(i, t) for i, t in items if len(t.split()) > 4]
    items += [(100, items[0][1]), (101, None), (102, " .,"), (103, "the of the of the of the of the of the of the of"), (None, "no name but words"),
              (104, "Rare-word"), (105, "same id"), (105, "comes twice here")]
    texts = [None, "", "?!", "the", "RARE (word)", "no\nname; but words", "the of " * 40, "comes twice here, same id"]
    for i in range(150):
        item = pick.choice(items)[1] or ""
        cut = item.split()[pick.randint(0, 3):]
        texts.append(f"{some(pick.randint(0, 30))} {'? '.join(cut).upper() if i % 2 else item} {some(pick.randint(0, 30))}")
    docs = [(i, t, "own") for i, t in enumerate(texts)] + [(9, texts[9], "own")] * 2 + [(None, texts[10], "own")]
    return (spark.createDataFrame(docs, "doc_id bigint, text string, items string"), docs,
            spark.createDataFrame(items, "item_id bigint, text string"), items)


@pytest.mark.parametrize("block_words", [1_000_000, 150])
def test_every_window_is_found_in_one_block_or_in_many(tables, block_words):
    docs, rows, benchmark, items = tables
    got = [(r.doc_id, r.n_words, [w for s in r.spans for w in range(s["first"], s["end"])], r["items"])
           for r in find_passages(docs, benchmark, block_words=block_words).collect()]
    assert sorted(map(str, got)) == sorted(str((i, *brute(t, items))) for i, t, _ in rows)
    assert sum(bool(g[2]) for g in got) > 60


def test_figures_per_document(tables):
    docs, rows, benchmark, items = tables
    for r in contamination(docs.filter("doc_id < 60"), benchmark).collect():
        n, hit, met = brute(rows[r.doc_id][1], items)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, len(hit), len(met), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(met).encode()).hexdigest()


def test_empty_tables(tables):
    docs, rows, benchmark, _ = tables
    assert contamination(docs.filter("doc_id < 0"), benchmark).count() == 0
    assert {r.n_hit for r in contamination(docs, benchmark.filter("item_id < 0")).collect()} == {0}

"""Texts cut for infilling, against a plain reading of the rules on made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinestar.llm.infill import MARKERS, UnitIndex, chunk_ends, chunks_of, cut_for_infill, infill_round_trip, restored_text

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


def brute(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    hexed = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(hexed[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in MARKERS) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(8)
    parts = ["word", "a", "Z" * 300, " ", "\n", "é", "中文", "𝒳", "12", "'", "\0", "<", "<P", "S>", "  ", "x9x"]
    shared = "".join(pick.choices(parts, k=900))
    texts = ["".join(pick.choices(parts, k=pick.choice([0, 1, 3, 40, 700]))) + (shared if i % 3 else "") for i in range(200)]
    odd = [None, "", "a", " ", "has <M> inside", "<P>", "y" * 70_000, "ab " * 40_000 + "end", "é" * 5_000]
    return [(i, t, "mine") for i, t in enumerate(texts + odd)] + [(None, "without an id", "x"), (3, texts[3], "again"), (3, texts[3], "again")]


def test_cuts_equal_the_plain_reading(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, form string")
    got = cut_for_infill(docs).withColumn("back", restored_text(F.col("infill"), F.col("form"))).collect()
    assert sorted(map(str, ((r.doc_id, r.units, r.form, r.prefix_chars, r.middle_chars, r.infill) for r in got))) == \
        sorted(str((i, *brute(i, t))) for i, t, _ in rows)
    assert all(r.back == (r.text or "") for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_digests_and_an_empty_table(spark, rows):
    docs = spark.createDataFrame(rows[:60], "doc_id bigint, text string, source string")
    for r in infill_round_trip(docs).collect():
        text = rows[r.doc_id][1] or ""
        assert r.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert r.output_sha256 == hashlib.sha256(brute(r.doc_id, text)[4].encode()).hexdigest()
    assert infill_round_trip(docs.filter("doc_id < 0")).count() == 0


def test_a_shared_passage_falls_into_the_same_chunks():
    random_bytes = np.random.default_rng(1).integers(97, 123, 60_000, dtype=np.uint8)
    passage = random_bytes[:20_000].tobytes()
    found = []
    for ahead in (b"", random_bytes[20_000:20_777].tobytes(), random_bytes[30_000:31_500].tobytes()):
        raw = ahead + passage
        cuts = chunks_of(chunk_ends(np.frombuffer(raw, np.uint8)), 0, len(raw))
        found.append({raw[a:b] for a, b in zip([0, *cuts], cuts)})
    assert len(set.intersection(*found)) > 0.9 * len(found[0])


def test_remembered_chunks_are_not_summarised_again():
    index, raw = UnitIndex(), np.frombuffer(b"some words, and 3 more. " * 500, np.uint8)
    edges, draws = np.array([0, len(raw)]), np.array([[5, 9]])
    first = index.locate(raw, edges, draws)
    index.known.encode = None
    assert (index.locate(raw, edges, draws) == first).all()

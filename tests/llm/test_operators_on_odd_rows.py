"""Every text operator on a small table with odd rows, against plain Python, and on an empty table."""

import hashlib
import re
import zlib
from array import array
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cinestar.llm import byte_pairs, exact_copies, languages, mixing, near_copies, shards, token_counts, token_files, toxicity
from cinestar.llm.chunks import json_tokenizer, tokenizer_file

# Made-up texts; ids 5 and 6 are copies but for white space, 9 is a near copy of 8, and row 7 comes twice.
LONG = " ".join(f"word{i % 977} and" for i in range(6000))
STORY = " ".join(f"w{i}" for i in range(60))
TEXTS = [(1, None, "a"), (2, "", "a"), (3, " \t\n", None), (4, LONG, "b"), (5, "One two  three", "b"), (6, "One two\nthree", None),
         (7, "x" * 3000 + " 中文 é<|endoftext|>", "a"), (7, "x" * 3000 + " 中文 é<|endoftext|>", "a"), (8, STORY, "c"),
         (9, STORY + " more", "c"), (10, "A b c d", "b"), (11, "a B c d", "b")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", s, 0, 0, "mine", 0.5) for i, t, s in TEXTS]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, size int, n_tokens int, kept string, score double")


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_file("byte_bpe_50k.json")


def by_id(df, *columns):
    return sorted(tuple(r) for r in df.select("doc_id", *columns).collect())


def test_byte_pairs_decode_to_the_text(docs):
    got = by_id(byte_pairs.byte_pair_round_trip(docs, tokenizer_file("byte_bpe_50k.tiktoken")), "decoded_sha256")
    assert got == sorted((i, hashlib.sha256((t or "").encode()).hexdigest()) for i, t, _ in TEXTS)


def test_token_counts_and_files_agree_with_the_library(docs, tokenizer):
    want = sorted((i, len(json_tokenizer(tokenizer).encode(t or "", add_special_tokens=False).ids)) for i, t, _ in TEXTS)
    assert by_id(token_counts.token_counts(docs, tokenizer), "n_tokens") == want
    stored = token_files.token_file_round_trip(docs, tokenizer).orderBy("start").collect()
    assert sorted((r.doc_id, r.n_tokens - 1) for r in stored) == want
    assert [r.start for r in stored] == [sum(r.n_tokens for r in stored[:i]) for i in range(len(stored))]
    texts = {i: t or "" for i, t, _ in TEXTS}
    for r in stored:
        ids = json_tokenizer(tokenizer).encode(texts[r.doc_id], add_special_tokens=False).ids + [0]
        assert r.ids_crc32 == zlib.crc32(array("I", ids).tobytes())


def test_shards_keep_equal_texts_together_and_slots_gapless(docs):
    rows = shards.even_shards(docs, 3).collect()
    assert sum(r["size"] for r in rows) == sum(len((t or "").encode()) + 8 for _, t, _ in TEXTS)
    assert len({r.shard for r in rows if r.doc_id == 7}) == 1
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_exact_copies(docs):
    plain = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t, _ in TEXTS]
    want = sorted((i, min(j for j, u in plain if u == t), sum(u == t for _, u in plain)) for i, t in plain)
    assert by_id(exact_copies.mark_copies(docs), "keep_id", "group_size") == want
    assert exact_copies.drop_copies(docs).columns == docs.columns


def test_near_copies(docs):
    got = dict(by_id(near_copies.near_copy_groups(docs), "component_id"))
    assert got == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8, 9: 8, 10: 10, 11: 10}


def test_mix_takes_each_source_to_its_target(docs):
    rows = mixing.mix(docs).collect()
    words = {i: len((t or "").split()) for i, t, _ in TEXTS}
    assert all(r["size"] == words[r.doc_id] and r.taken <= 3 * r["size"] for r in rows)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix(docs).collect()))
    assert mixing.take_mix(docs).columns == docs.columns


def test_copies_and_mix_of_rows_with_missing_and_repeated_ids(spark):
    # Made-up rows: ids that are NULL or stand for several texts, and copies of a row.
    other = " ".join(f"v{i}" for i in range(40))
    rows = [(None, "alone without id", "a"), (None, STORY, "a"), (3, STORY, "a"), (3, STORY, "a"), (3, other, "a"),
            (None, other + " more", "a"), (5, "five", "b"), (5, "another five", "b"), (None, "copy", "b"), (None, "copy", "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")

    def left(df):
        return sorted(map(tuple, df.collect()), key=str)

    single = [rows[i] for i in (0, 2, 4, 5, 6, 7, 8)]
    assert left(exact_copies.drop_copies(docs)) == sorted(single, key=str)
    single.remove(rows[5])
    assert left(near_copies.drop_near_copies(docs)) == sorted(single, key=str)
    groups = near_copies.near_copy_groups(docs).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in groups) == sorted(
        (str(i), "3" if t.startswith((STORY, other)) else str(i)) for i, t, _ in rows)
    assert sum(r.kept for r in groups) == len(single)
    taken = Counter(left(mixing.take_mix(docs)))
    assert all(n <= 3 * rows.count(row) for row, n in taken.items())
    sizes = mixing.mix(docs).collect()
    assert sum(n * len(row[1].split()) for row, n in taken.items()) == sum(r.taken for r in sizes)


def test_models_without_enough_labels_still_answer(spark, docs):
    found = {r.doc_id: r for r in languages.languages_of(docs).collect()}
    assert found[1].lang_pred == found[3].lang_pred == "und" and found[4].lang_pred == "en"
    labels = spark.createDataFrame([(4, 0, None), (5, None, 1)], "doc_id bigint, toxic int, lang string")
    assert {r.predicted for r in toxicity.toxicity_of(docs, labels).collect()} == {0}


def test_empty_tables_give_empty_results(spark, docs, tokenizer):
    none, ranks = docs.filter(F.lit(False)), tokenizer_file("byte_bpe_50k.tiktoken")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    for result in (byte_pairs.byte_pair_round_trip(none, ranks), token_counts.token_counts(none, tokenizer),
                   token_files.token_file_round_trip(none, tokenizer), shards.even_shards(none), exact_copies.mark_copies(none),
                   near_copies.near_copy_groups(none), mixing.mix(none), languages.languages_of(none),
                   toxicity.toxicity_of(none, labels)):
        assert result.count() == 0

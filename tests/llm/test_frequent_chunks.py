"""The table of frequent chunks speeds counting up and never changes a count."""

import os

from cinestar.llm import token_counts as T
from cinestar.llm.chunks import json_tokenizer, tokenizer_file


def test_chunks_outside_the_table_are_encoded_all_the_same(spark):
    # Made-up texts in many splits: their numbered words are not in the table.
    splits = 20
    docs = spark.range(0, 40 * splits, 1, splits).selectExpr(
        "id AS doc_id", "if(id % 11 = 0, NULL, concat('common words, then ', repeat(concat('word', id div 40, ' '), 3), ' 12345!')) AS text")
    file = tokenizer_file("byte_bpe_50k.json", os.environ["TOKENIZER_DIR"])
    table = T.frequent_chunks(file)
    assert {"common", " words", " then", " word"} <= set(table) and f" word{splits - 1}" not in table
    assert len(table) == T.FREQUENT and T.frequent_chunks(file, n=3) == table[:3]
    library = json_tokenizer(file)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = {r.doc_id: r.n_tokens for r in T.token_counts(docs, file).collect()}
    assert got == {i: len(library.encode(t, add_special_tokens=False)) for i, t in texts.items()}


def test_counting_tokens_shuffles_nothing(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    file = tokenizer_file("byte_bpe_50k.json", os.environ["TOKENIZER_DIR"])
    plan = T.token_counts(docs, file)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert T.token_counts(docs.filter("doc_id > 5"), file).collect() == []


def test_no_text_is_read_before_the_counts_are(spark):
    # A made-up table that cannot be read: planning its counts must not touch a row.
    docs = spark.range(3).selectExpr("id AS doc_id", "raise_error('read') AS text")
    T.token_counts(docs, tokenizer_file("byte_bpe_50k.json", os.environ["TOKENIZER_DIR"]))

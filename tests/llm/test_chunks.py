"""Texts cut into chunks are encoded as the whole text is, and caches forget nothing that is still in use."""

import random

import numpy as np
import pyarrow as pa

from cinestar.llm.chunks import CHUNK, WORD_CHUNK, ChunkIds, LastingCache, cut_texts, json_tokenizer, tokenizer_file
from cinestar.llm.token_files import _encoded

# Made-up text with words, punctuation and white space in unusual places.
TEXT = " Well,then... it's 3.14,or 3,14!?  é,É_a,b \n\t,x; <|endoftext|>, ﬁn,\u0301a 中文,文。x\u00a0,y  "


def test_chunks_encode_like_the_whole_text():
    known = json_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    whole = known.encode(TEXT, add_special_tokens=False).ids
    for cut in (CHUNK, WORD_CHUNK):
        chunks = cut.findall(TEXT)
        assert "".join(chunks) == TEXT
        assert [i for c in chunks for i in known.encode(c, add_special_tokens=False).ids] == whole


def test_lasting_cache_encodes_frequent_chunks_once():
    asked = []
    cache = LastingCache(lambda new: asked.extend(new) or [c.upper() for c in new], limit=10)
    for i in range(40):
        assert cache.values_of(["often", f"rare{i}"]) == ["OFTEN", f"RARE{i}"]
    assert asked.count("often") == 1 and len(asked) == 41 and len(cache) <= 10


class _Asked:
    """A tokenizer that counts how many texts it is given."""

    def __init__(self, known):
        self.known, self.texts, self.encode = known, 0, known.encode

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.known.encode_batch_fast(texts, **options)


def test_texts_encoded_together_have_the_ids_of_each_alone():
    known = json_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    # Made-up texts of pieces that meet in unusual ways.
    pieces = [*"aZé1½., \n\t\r\x1c\x85\xa0\u2003\u3000“¿'中😀_\x00\u0301", "  ", "'s", "<|endoftext|>", "the", " of"]
    made = random.Random(3)
    texts = ["", TEXT, *("".join(made.choices(pieces, k=made.randrange(14))) for _ in range(5_000)), ""]
    whole = [np.array(e.ids, "<u2").tobytes() for e in known.encode_batch_fast(texts, add_special_tokens=False)]
    column = pa.array(["before", *texts])[1:]
    assert "".join(cut_texts(column)[0].to_pylist()) == "".join(texts)
    for limit in (100_000, 10):
        cache = ChunkIds(known, "<u2", limit)
        assert [_encoded(column, cache, b"") for _ in range(2)] == [whole, whole]


def test_words_are_asked_about_together_and_once():
    asked = _Asked(json_tokenizer(tokenizer_file("byte_bpe_50k.json")))
    cache = ChunkIds(asked, "<u2", 10_000)
    texts = pa.array([" ".join(f"word{i}" for i in range(2_000))])
    assert _encoded(texts, cache, b"") == _encoded(texts, cache, b"")
    assert asked.texts <= 21

"""The text classifiers: their kernel against listed subsequences, and accuracy on texts they never learned from."""

import random
from collections import Counter
from itertools import product

import pytest

from cinestar.llm.languages import languages_of
from cinestar.llm.toxicity import DISCOUNT, features


def _listed(text: str) -> Counter:
    """Every run of four characters with at most one foreign one between neighbours, and its discounted count."""
    letters = [c if c.isalpha() else " " for c in text.lower()] + [" "] * 8
    found = Counter()
    for start, gaps in product(range(len(text)), product((0, 1), repeat=3)):
        places = [start]
        for gap in gaps:
            places.append(places[-1] + 1 + gap)
        run = "".join(letters[p] for p in places)
        if run.count(" ") <= 1:
            found[run] += DISCOUNT ** sum(gaps)
    return found


@pytest.mark.parametrize("one, other", [("grobfix", "gr.obfix"), ("Banana", "bananas!"), ("aaaaaa", "aaa aaa"), ("xy", "xyz"), ("abcd", "efgh"), ("", "abcd")])
def test_kernel_equals_listed_subsequences(one, other):
    def product_of(a, b):
        return sum(n * b.get(run, 0) for run, n in a.items())
    assert product_of(features(one), features(other)) == pytest.approx(product_of(_listed(one), _listed(other)))


def test_languages_of_texts_never_learned_from(spark):
    # Made-up languages: each has syllables of its own, and some that all share.
    rng = random.Random(2)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ein"], "cc": ["дом", "ать", "ка"]}
    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang] + ["ta", "ne"], k=3)) for _ in range(rng.randint(5, 40)))
    langs = [rng.choice(list(syllables)) for _ in range(300)]
    rows = [(i, text(lang), lang) for i, lang in enumerate(langs)] + [(300, None, "aa"), (301, "12 - 3!", "bb"), (302, "", None)]
    found = {r.doc_id: r for r in languages_of(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()}
    assert len(found) == 303 and all(found[i].lang_pred == "und" and found[i].score == 0 for i in (300, 301, 302))
    unseen = [i for i in range(300) if found[i].held_out]
    assert len(unseen) > 60 and sum(found[i].lang_pred == langs[i] for i in unseen) >= 0.97 * len(unseen)

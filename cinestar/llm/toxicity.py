"""Toxic texts, found by a support vector machine on a subsequence kernel.

The kernel compares two pieces of text by the sequences of four characters they share.  Characters may
have one foreign character between each other, at a discount, so an insult keeps most of its
sequences when characters are inserted.  The machine sees a span of a sentence through its kernel values
with some hundred landmark pieces of words (Nyström's method).  Once fitted, landmarks and weights fold into a
single table of sequence weights: scoring a span adds up the table's entries and equals the kernel machine exactly.

Labels say that a text is toxic, not where.  So of each toxic text the span that looks worst
counts as toxic, and after each fit it is chosen anew, along with the worst spans of clean texts.
"""

from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.llm.chunks import text_or_empty
from cinestar.llm.numbering import stored
from cinestar.llm.samples import fold_of, per_class

# Documents per label and landmark pieces of words that the machine is fitted on.
PER_LABEL = 1_200
LANDMARKS = 240
THRESHOLD = 0.3
PIECE = 6
PUNCTUATION = ".,;:!?\"'()"

SEQUENCE = 4
DISCOUNT = 0.6
GAPS = [(sum(g), np.cumsum([0, *(1 + x for x in g)])) for g in product((0, 1), repeat=SEQUENCE - 1)]
REACH = 2 * SEQUENCE
# Bytes at which a span's sequences may start: a long word, or a short one with insertions.
SPAN = 10

# 32 classes of bytes: a-z in either case, four for the bytes of other letters, 0 for everything else.
_CLASS = np.zeros(256, np.uint32)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[128:] = 27 + np.arange(128) % 4
# Codes of sequences with at most one character that is no letter; others say nothing about words.
_digits = [np.arange(1 << 5 * SEQUENCE) >> 5 * i & 31 for i in range(SEQUENCE)]
_TELLING = sum((d == 0).astype(int) for d in _digits) <= 1


def _sequences(raw: np.ndarray):
    """Discount and codes of the sequences that start at each byte of ``raw``, for each way of leaving gaps."""
    classes = np.append(_CLASS[raw], np.zeros(REACH, np.uint32))
    shifted = [[classes[i:i + len(raw)] << np.uint32(5 * (SEQUENCE - 1 - k)) for i in range(REACH - 1)]
               for k in range(SEQUENCE)]
    for gaps, places in GAPS:
        code = shifted[0][0] | shifted[1][places[1]]
        for k in range(2, SEQUENCE):
            code = code | shifted[k][places[k]]
        yield DISCOUNT ** gaps, code


def features(text: str) -> dict[int, float]:
    """The kernel's explicit features of a short text: each telling sequence's code and discounted count."""
    found = Counter()
    for worth, codes in _sequences(np.frombuffer(text.encode(), np.uint8)):
        for code in codes[_TELLING[codes]].tolist():
            found[code] += worth
    return found


def span_scores(raw: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each byte of ``raw``, the summed weights in ``table`` of the span that starts there."""
    total = np.zeros(len(raw) + SPAN)
    for worth, codes in _sequences(raw):
        total[:len(raw)] += worth * table[codes]
    total = np.append(0, np.cumsum(total))
    return total[SPAN:SPAN + len(raw)] - total[:len(raw)]


def _fit_svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps; the last one is the offset."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(rounds):
        on = y * (x @ w) < 1
        a = x[on] * cost[on, None]
        new = np.linalg.solve(ridge + a.T @ x[on], a.T @ y[on])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _fit_scale(score: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and offset that turn text scores into probabilities where ``share`` of all texts is toxic."""
    x = np.stack([score, np.ones(len(score))], axis=1)
    n = toxic.sum()
    target = np.where(toxic, (n + 1) / (n + 2), 1 / (len(toxic) - n + 2))
    weight = np.where(toxic, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2),
                             x.T @ (weight * (p - target)) + 1e-3 * w)
    return float(w[0]), float(w[1])


class ToxicityModel:
    """The folded machine: a table of sequence weights, and a document score's scale."""

    def __init__(self, table: np.ndarray, slope: float = 0.0, offset: float = -9.0):
        self.table, self.slope, self.offset = table, slope, offset

    def worst(self, texts: list[str]) -> np.ndarray:
        """The highest span score of each text."""
        worst = np.zeros(len(texts))
        for i, t in enumerate(texts):
            if t:
                worst[i] = span_scores(np.frombuffer(t.encode(), np.uint8), self.table).max()
        return worst

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.worst(texts) * self.slope + self.offset, -30, 30)))


def _pieces(text: str) -> set[str]:
    """Runs of ``PIECE`` characters within the lower-cased words of ``text``, a word's edges included."""
    return {w[i:i + PIECE] for w in {f" {w.strip(PUNCTUATION)} " for w in text.lower().split()}
            for i in range(max(1, len(w) - PIECE + 1))}


def _landmarks(texts: list[str], toxic: np.ndarray, n: int) -> tuple[list[str], dict[str, float]]:
    """Pieces of words that tell toxic documents from clean ones, most telling first, and what each is worth."""
    seen = [Counter(), Counter()]
    for text, bad in zip(texts, toxic):
        seen[int(bad)].update(_pieces(text))
    bad, good = toxic.sum() + 1, (~toxic).sum() + 1
    worth = {p: (np.log((k + 0.1) / bad) - np.log((seen[0][p] + 0.5) / good)) * np.sqrt(k)
             for p, k in seen[1].items() if k * good > 2 * bad * seen[0][p] and features(p)}
    return sorted(worth, key=lambda p: (-worth[p], p))[:n], worth


def fit_machine(texts: list[str], toxic: np.ndarray, share: float | None = None, seed: int = 11, landmarks: int = LANDMARKS) -> ToxicityModel:
    """A model from whole texts and their labels; without both kinds of label nothing counts as toxic.

    ``share`` is the share of toxic texts where the model will be used, that of ``toxic`` if None.
    """
    table = np.zeros(1 << 5 * SEQUENCE, np.float32)
    words, worth_of = _landmarks(texts, toxic, landmarks) if toxic.any() and not toxic.all() else ([], {})
    if not words:
        return ToxicityModel(table)
    marks = [features(w) for w in words]
    codes = np.array(sorted(set().union(*marks)))
    explicit = np.zeros((len(codes), len(marks)))
    for j, mark in enumerate(marks):
        explicit[np.searchsorted(codes, list(mark)), j] = list(mark.values())
    explicit /= np.sqrt((explicit ** 2).sum(axis=0))
    value, vector = np.linalg.eigh(explicit.T @ explicit)
    kept = value > 1e-3
    fold = explicit @ (vector[:, kept] / np.sqrt(value[kept]))
    place = np.full(len(table), len(codes))
    place[codes] = np.arange(len(codes))
    fold_or_none = np.vstack([fold, np.zeros(fold.shape[1])])

    def seen_by_landmarks(raw: np.ndarray, start: int) -> np.ndarray:
        total = np.zeros(fold.shape[1])
        for worth, found in _sequences(raw[start:start + SPAN + REACH]):
            at = place[found[:SPAN]]
            total += worth * fold_or_none[at].sum(axis=0)
        return total

    def by_pieces(text: str) -> int:
        best = max(_pieces(text), key=lambda p: (worth_of.get(p, 0.0), p), default="")
        return max(0, len(text[:text.lower().find(best.strip())].encode()) - 1)

    def by_table(text: str) -> int:
        return int(np.argmax(span_scores(np.frombuffer(text.encode(), np.uint8), table)))

    random = np.random.default_rng(seed)
    bad, good = [t for t, x in zip(texts, toxic) if x and t], [t for t, x in zip(texts, toxic) if not x and t]
    below = [seen_by_landmarks(np.frombuffer(t.encode(), np.uint8), int(random.integers(len(t)))) for t in good * 3]
    for looks in (by_pieces, by_table, by_table, by_table):
        above = [seen_by_landmarks(np.frombuffer(t.encode(), np.uint8), looks(t)) for t in bad]
        if looks is by_table:
            below += [seen_by_landmarks(np.frombuffer(t.encode(), np.uint8), looks(t)) for t in good]
        y = np.r_[np.ones(len(above)), -np.ones(len(below))]
        w = _fit_svm(np.array(above + below), y, np.where(y > 0, len(below) / len(above), 1.0))
        table[codes] = fold @ w[:-1]
    model = ToxicityModel(table)
    return ToxicityModel(table, *_fit_scale(
        model.worst(texts), toxic, toxic.mean() if share is None else share))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = PER_LABEL, seed: int = 11) -> ToxicityModel:
    """A model from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``), all of which may be learned from.

    At most ``most`` documents per label are read to the driver.  Rows without text or label teach nothing.
    """
    known = labels.select("doc_id", "toxic").filter("toxic IS NOT NULL AND doc_id IS NOT NULL").distinct()
    known = known.join(docs.filter("text IS NOT NULL").select("doc_id"), "doc_id", "left_semi")
    known = stored(known, "labelled")
    share = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    chosen = F.broadcast(per_class(known, "toxic", most, seed))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").toPandas().sort_values(["doc_id", "text"])
    return fit_machine(rows["text"].tolist(), rows["toxic"].to_numpy().astype(int) == 1, share, seed)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic in ``score``; NULL and empty texts get a low one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts.to_pylist()), pa.float64())

    return docs.withColumn(score, F.arrow_udf(rate, "double")(text_or_empty(text)))


def toxicity_of(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row; one fold of the ids is never learned from."""
    out = fold_of("doc_id", folds) == held_out
    model = fit_toxicity(docs.filter(~out), labels.filter(~out))
    return (score_toxicity(docs.select("doc_id", "text", out.alias("held_out")), model).drop("text")
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`toxicity_of` predicts to be toxic."""
    out = fold_of("doc_id", 4) == 2
    model = fit_toxicity(docs.filter(~out), labels.filter(~out))
    return score_toxicity(docs, model, score="__toxic").filter(F.col("__toxic") < THRESHOLD).drop("__toxic")

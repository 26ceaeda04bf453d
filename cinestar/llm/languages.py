"""Language identification by a sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed 1- to 3-grams of characters.  Document frequencies cover every
document the model may learn from.  Weights are fitted on a bounded sample with follow-the-regularised-leader
steps, whose L1 part leaves most weights at zero; a temperature fitted on documents kept back from the
weights makes the scores probabilities.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.llm.chunks import text_or_empty
from cinestar.llm.samples import fold_of, per_class

FEATURE_BITS = 15
FEATURES = 1 << FEATURE_BITS
# Documents per language that the weights are fitted on.
PER_LANGUAGE = 600
UNKNOWN = "und"

_HASH = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed character 1-, 2- and 3-gram occurs in the lower-cased text."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    counts, hashed = np.zeros(FEATURES, np.int64), np.zeros(len(chars), np.uint32)
    for n in range(min(3, len(chars))):
        hashed = (hashed[:len(chars) - n] ^ chars[n:]) * _HASH[n]
        hashed ^= hashed >> np.uint32(15)
        counts += np.bincount(hashed * _HASH[3] >> np.uint32(32 - FEATURE_BITS), minlength=FEATURES)
    return counts


def document_frequencies(docs: DataFrame, text: str = "text") -> tuple[int, np.ndarray]:
    """Number of documents, and in how many each feature occurs."""
    def count(batches):
        n, seen = 0, np.zeros(FEATURES, np.int64)
        for batch in batches:
            for t in batch.column(0).to_pylist():
                seen += ngram_counts(t) > 0
                n += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, FEATURES)), pa.array(np.r_[n, seen])], ["feature", "n"])

    rows = (docs.select(text_or_empty(text)).mapInArrow(count, "feature bigint, n bigint")
            .groupBy("feature").agg(F.sum("n").alias("n")).orderBy("feature").toPandas()["n"].to_numpy())
    return (int(rows[0]), rows[1:]) if len(rows) else (0, np.zeros(FEATURES, np.int64))


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features that occur, and their values scaled to length 1."""
    at = np.flatnonzero(counts)
    value = (1 + np.log(counts[at])) * idf[at]
    return at, (value / max(1e-12, np.sqrt(value @ value))).astype(np.float32)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(rows: list, labels: np.ndarray, classes: int, *, epochs: int = 4, alpha: float = 0.5, beta: float = 1.0,
             l1: float = 0.02, l2: float = 0.01, seed: int = 7) -> np.ndarray:
    """Weights per feature and class from ``rows`` of (features, values), by FTRL-proximal steps."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, value = rows[i]
            w, old = weights(z[at], n[at]), n[at]
            error = _softmax(value @ w)
            error[labels[i]] -= 1
            step = value[:, None] * error
            n[at] = old + step ** 2
            z[at] += step - (np.sqrt(n[at]) - np.sqrt(old)) / alpha * w
    return weights(z, n).astype(np.float32)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which the true labels are likeliest."""
    grid = np.geomspace(0.02, 5, 80)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


class LanguageModel:
    """Fitted weights; predicts a text's language and the probability of that language."""

    def __init__(self, names: list[str], idf: np.ndarray, weights: np.ndarray, temperature: float):
        self.names, self.idf, self.weights, self.temperature = names, idf, weights, temperature

    def predict(self, text: str) -> tuple[str, float]:
        if not self.names or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        at, value = tf_idf(ngram_counts(text), self.idf)
        chance = _softmax(value @ self.weights[at] / self.temperature)
        best = int(np.argmax(chance))
        return self.names[best], float(chance[best])


def fit_languages(docs: DataFrame, most: int = PER_LANGUAGE, seed: int = 7) -> LanguageModel:
    """A model of the languages in ``docs`` (``doc_id, text, lang``), whose rows may all be learned from.

    Rows without text or language teach nothing.  At most ``most`` documents per language fit the weights
    and the temperature; one in five of them is kept for the temperature.
    """
    docs = docs.select("doc_id", "text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    total, seen = document_frequencies(docs)
    idf = np.log((1 + total) / (1 + seen)) + 1
    chosen = per_class(docs.select("doc_id", "lang"), "lang", most, seed).select("doc_id")

    def vectors(batches):
        for batch in batches:
            pairs = [tf_idf(ngram_counts(t), idf) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([a.astype("<u2").tobytes() for a, _ in pairs], pa.binary()),
                 pa.array([v.astype("<f4").tobytes() for _, v in pairs], pa.binary())], ["lang", "features", "values"])

    # Bounded by the languages times ``most``.
    rows = (docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")
            .mapInArrow(vectors, "lang string, features binary, values binary").toPandas()
            .sort_values(["lang", "features", "values"]))
    if rows.empty:
        return LanguageModel([], idf, np.zeros((FEATURES, 0), np.float32), 1.0)
    names = sorted(rows["lang"].unique())
    labels = rows["lang"].map({name: i for i, name in enumerate(names)}).to_numpy()
    data = [(np.frombuffer(a, "<u2").astype(np.int64), np.frombuffer(v, "<f4"))
            for a, v in zip(rows["features"], rows["values"])]
    kept = np.random.default_rng(seed).random(len(data)) < 0.2
    weights = fit_ftrl([d for d, k in zip(data, kept) if not k], labels[~kept], len(names))
    logits = np.array([v @ weights[a] for (a, v), k in zip(data, kept) if k]).reshape(-1, len(names))
    return LanguageModel(names, idf, weights, fit_temperature(logits, labels[kept]) if kept.any() else 1.0)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` for each whole text; columns of these names are replaced.

    A text that is NULL or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([n for n, _ in found], pa.string()),
                                           pa.array([s for _, s in found], pa.float64())], ["lang_pred", "score"])

    found = docs.withColumn("__found", F.arrow_udf(predict, "lang_pred string, score double")(text_or_empty(text)))
    return found.withColumns({c: F.col(f"__found.{c}") for c in ("lang_pred", "score")}).drop("__found")


def languages_of(docs: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for each row; one fold of the ids is never learned from."""
    out = fold_of("doc_id", folds) == held_out
    model = fit_languages(docs.filter(~out))
    return identify(docs.select("doc_id", "text", out.alias("held_out")), model).drop("text")

"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed n-grams of one to three characters. A
multinomial logistic regression learns from them with follow-the-regularised-
leader: its L1 penalty leaves most weights at zero, its L2 penalty keeps the rest
small. A temperature fitted on rows that the regression hasn't seen turns scores
into probabilities.

Document frequencies come from all labelled rows. The regression itself runs on
the driver over a bounded sample of ``ROWS_PER_LANGUAGE`` rows per language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 16
ROWS_PER_LANGUAGE = 800
CALIBRATION = 0.2
UNKNOWN = "und"

_PART = 1 << 20


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of a whole text, in lower case, and how often each occurs."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for first in range(0, len(text), _PART):
        # Parts overlap by two characters so that no n-gram is lost between them.
        part = text[max(0, first - 2) : first + _PART].lower()
        letters = np.frombuffer(part.encode("utf-32-le", "replace"), dtype=np.uint32)
        grams = letters * np.uint32(0x9E3779B1)
        for n in range(3):
            if n:
                grams = (grams[:-1] ^ (grams[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + letters[n:]
            new = grams[max(0, min(first, 2) - n) :]
            counts += np.bincount((new * np.uint32(0xC2B2AE35)) >> np.uint32(16), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each task's number of documents per n-gram, with the number of all documents as n-gram -1."""
    held, documents = np.zeros(BUCKETS, dtype=np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            held[ngram_counts(text.as_py())[0]] += 1
        documents += batch.num_rows
    found = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(found, -1)), pa.array(np.append(held[found], documents))], names=["gram", "documents"]
    )


@dataclass
class LanguageModel:
    """Languages with a weight per n-gram and language, and the temperature of their scores."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = np.log1p(counts) * self.idf[grams]
        return values / (np.sqrt(values @ values) or 1.0)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``UNKNOWN`` and 0 for texts without a letter."""
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        grams, counts = ngram_counts(text)
        chances = softmax(self.vector(grams, counts) @ self.weights[grams] / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def follow_the_leader(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    classes: int,
    rate: float = 1.0,
    l1: float = 0.05,
    l2: float = 0.1,
    passes: int = 3,
) -> np.ndarray:
    """Weights of a multinomial logistic regression on sparse rows of (places, values)."""
    sums = np.zeros((BUCKETS, classes))
    squares = np.zeros((BUCKETS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            places, values = rows[i]
            z, n = sums[places], squares[places]
            now = weights(z, n)
            error = softmax(values @ now)
            error[labels[i]] -= 1
            slope = values[:, None] * error
            grown = n + slope**2
            sums[places] = z + slope - (np.sqrt(grown) - np.sqrt(n)) / rate * now
            squares[places] = grown
    return weights(sums, squares)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature at which the labels are likeliest."""
    if not len(scores):
        return 1.0
    choices = np.geomspace(0.2, 10, 200)
    right = np.arange(len(labels)), labels
    loss = [-np.log(softmax(scores / t)[right] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cut = [ngram_counts(text.as_py()) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [
                batch["lang"],
                pa.array([g.astype(np.uint16).tobytes() for g, _ in cut], pa.binary()),
                pa.array([c.astype(np.uint32).tobytes() for _, c in cut], pa.binary()),
            ],
            names=["lang", "grams", "counts"],
        )


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of labelled rows; rows with a null in either are left out.

    At most about ``ROWS_PER_LANGUAGE`` different rows of each language, chosen by a hash of their text, are used
    for the regression. Without labelled rows the model knows no language.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    frequencies = labelled.select("text").mapInArrow(_document_frequencies, "gram long, documents long")
    frequencies = frequencies.groupBy("gram").agg(F.sum("documents").alias("documents")).toPandas()
    held = np.zeros(BUCKETS + 1)
    held[frequencies["gram"]] = frequencies["documents"]
    idf = np.log((1 + held[-1]) / (1 + held[:-1])) + 1
    # Copies of a text count once, or they would leave no place for it.
    sizes = labelled.groupBy("lang", F.xxhash64("text").alias("key")).count().groupBy("lang").agg(F.count("*").alias("rows"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < F.lit(float(ROWS_PER_LANGUAGE << 40)) / F.col("rows")
    # One row per language; the model below holds far more for each.
    sample = labelled.join(F.broadcast(sizes), "lang").where(drawn).select("text", "lang").distinct()
    sample = sample.mapInArrow(_features, "lang string, grams binary, counts binary").toPandas()
    sample = sample.sort_values(["lang", "grams", "counts"], ignore_index=True)
    languages = sorted(sample["lang"].unique())
    model = LanguageModel(languages, idf, np.zeros((BUCKETS, len(languages))))
    rows = []
    for grams, counts in zip(sample["grams"], sample["counts"], strict=True):
        grams = np.frombuffer(grams, dtype=np.uint16)
        rows.append((grams, model.vector(grams, np.frombuffer(counts, dtype=np.uint32))))
    labels = np.searchsorted(languages, sample["lang"]) if languages else np.zeros(0, dtype=int)
    held_back = np.random.default_rng(1).random(len(rows)) < CALIBRATION
    seen = np.flatnonzero(~held_back)
    if len(seen):
        model.weights = follow_the_leader([rows[i] for i in seen], labels[seen], len(languages))
        unseen = np.flatnonzero(held_back)
        scores = np.array([rows[i][1] @ model.weights[rows[i][0]] for i in unseen])
        model.temperature = fit_temperature(scores, labels[unseen])
    model.weights = model.weights.astype(np.float32)
    return model


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """A struct column of ``lang`` and ``score``, the probability of that language.

    Texts that are null, empty or without a letter are ``UNKNOWN``, with score 0.
    """
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [sent.value.predict(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            names=["lang", "score"],
        )

    return predict(text)

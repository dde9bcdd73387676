"""Toxicity by a support vector machine with a subsequence string kernel.

The kernel compares two words by their common subsequences of ``LETTERS``
characters, each weighted by how far it is spread out. Gaps and inserted
characters therefore lower the similarity of an insult to its usual spelling only
a little. The machine learns in the space that a few landmark words span
(Nyström), from the words of sentences in labelled documents. Its decision is a
sum over subsequences, so what the landmarks contribute is folded into one weight
per subsequence, and scoring doesn't slow down with their number. A document is
as toxic as its worst word.
"""

import re
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfold.llm.near_duplicates import near_duplicates
from recordfold.session import cut_lineage

ROWS_PER_LABEL = 6000
ROUNDS = 10
NEGATIVES = 3000
LANDMARKS = 100
INSULT_LANDMARKS = 300
KERNEL_ROWS = 512

LETTERS = 3
DECAY = 0.6
LENGTH = 20
CACHE = 1_000_000

# Letters are a to z, without their accents, or share the symbols of other scripts, of which an
# alphabet's neighbours have different ones. All else, and the filling after a word's end, are gaps.
OTHERS = 101
GAP, SYMBOLS = 26 + OTHERS, 27 + OTHERS

_SPELLED = re.compile(r"(?<!\S)\S(?:[^\S\n]+\S){2,}(?!\S)")
_ENDS = ".,;:!?\"'()[]{}<>|"


def suspects(text: str | None) -> set[str]:
    """The different words of a text, in lower case, and words spelled out with spaces.

    Words of more than ``LENGTH`` characters are cut into overlapping parts.
    """
    text = (text or "").lower()
    words = {word.strip(_ENDS) for word in text.split()}
    words.update(re.sub(r"\s", "", spelled) for spelled in _SPELLED.findall(text))
    for word in [word for word in words if len(word) > LENGTH]:
        words.remove(word)
        words.update(word[i : i + LENGTH] for i in range(0, len(word) - LENGTH // 2, LENGTH // 2))
    return {word for word in words if len(word) >= LETTERS}


def _symbol(char: str) -> int:
    base, *marks = unicodedata.normalize("NFKD", char)
    letter = (base if all(map(unicodedata.combining, marks)) else char).lower()[0]
    if "a" <= letter <= "z":
        return ord(letter) - ord("a")
    return 26 + ord(letter) % OTHERS if letter.isalpha() else GAP


# The symbol of each code point, filled in when it first occurs.
_UNKNOWN = 255
_KNOWN = np.full(sys.maxunicode + 1, _UNKNOWN, dtype=np.uint8)


def coded(words: list[str]) -> np.ndarray:
    """Words as rows of ``LENGTH`` symbols."""
    joined = "".join(word[:LENGTH].ljust(LENGTH, "\0") for word in words)
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32).reshape(len(words), LENGTH)
    symbols = _KNOWN[points]
    if (symbols == _UNKNOWN).any():
        for point in np.unique(points[symbols == _UNKNOWN]):
            _KNOWN[point] = _symbol(chr(point))
        symbols = _KNOWN[points]
    return symbols.astype(np.int32)


def kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The subsequence kernel of each row of ``left`` with the same row of ``right``.

    A common subsequence counts ``DECAY`` to the power of its spans in both words.
    """
    square = DECAY**2
    same = (left[:, :, None] == right[:, None, :]) & (left[:, :, None] != GAP)
    ending = same.astype(np.float32) * np.float32(square)
    for _ in range(LETTERS - 1):
        for axis in (1, 2):
            moved = np.moveaxis(ending, axis, 0)
            for i in range(1, len(moved)):
                moved[i] += np.float32(DECAY) * moved[i - 1]
        begun = np.zeros_like(ending)
        begun[:, 1:, 1:] = ending[:, :-1, :-1]
        ending = begun * same * np.float32(square)
    return ending.sum(axis=(1, 2), dtype=np.float64)


def _lengths(words: np.ndarray) -> np.ndarray:
    """How many symbols each row has up to its last letter."""
    return ((words != GAP) * np.arange(1, words.shape[1] + 1)).max(axis=1, initial=0)


def _alike_long(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of similar length, by their places and cut to the longest: work on a word grows with a power of its length."""
    lengths = _lengths(words)
    order = np.argsort(lengths, kind="stable")
    for first in range(0, len(order), KERNEL_ROWS):
        places = order[first : first + KERNEL_ROWS]
        yield places, words[places, : max(1, lengths[places[-1]])]


def similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The kernel of all rows with all others, scaled to 1 for equal words."""
    out, own = np.empty((len(left), len(right))), kernel(right, right)
    lengths = np.maximum(_lengths(right), 1)
    for places, part in _alike_long(left):
        scale = np.sqrt(np.maximum(np.outer(kernel(part, part), own), 1e-12))
        for column, word in enumerate(right):
            short = word[: lengths[column]]
            out[places, column] = kernel(part, np.broadcast_to(short, (len(part), len(short))))
        out[places] /= scale
    return out


@dataclass
class ToxicityModel:
    """A weight per subsequence, the machine's offset, and the scale that makes scores probabilities."""

    weights: np.ndarray
    offset: float
    slope: float = 1.0
    shift: float = 0.0

    def decide(self, words: list[str]) -> np.ndarray:
        """The machine's decision on each word: above 0 for insults."""
        out = np.zeros(len(words))
        for places, symbols in _alike_long(coded(words)):
            total = np.zeros(len(symbols), dtype=np.float32)
            columns = np.ascontiguousarray(symbols.T)
            for i in range(len(columns)):
                for j in range(i + 1, len(columns)):
                    pair = (columns[i] * SYMBOLS + columns[j]) * SYMBOLS
                    for k in range(j + 1, len(columns)):
                        total += self.weights[pair + columns[k]] * np.float32(DECAY ** (k - i + 1))
            out[places] = total / np.sqrt(np.maximum(kernel(symbols, symbols), 1e-12)) + self.offset
        return out

    def probability(self, decision: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * decision + self.shift, -30, 30))))


def _folded(landmarks: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The weight of each subsequence in a sum of scaled landmarks."""
    weights = np.zeros(SYMBOLS**LETTERS)
    scale = factors / np.sqrt(np.maximum(kernel(landmarks, landmarks), 1e-12))
    for i in range(LENGTH):
        for j in range(i + 1, LENGTH):
            for k in range(j + 1, LENGTH):
                letters = landmarks[:, i], landmarks[:, j], landmarks[:, k]
                place = (letters[0] * SYMBOLS + letters[1]) * SYMBOLS + letters[2]
                np.add.at(weights, place, np.where(np.max(letters, axis=0) == GAP, 0, scale * DECAY ** (k - i + 1)))
    return weights.astype(np.float32)


def train_machine(insults: list[str], harmless: list[str]) -> ToxicityModel:
    """A linear machine with squared hinge loss over the landmarks' space; both labels weigh the same.

    The first ``INSULT_LANDMARKS`` insults and about ``LANDMARKS`` harmless words are landmarks.
    """
    examples = [spelling for word in insults for spelling in disguised(word)]
    words = coded([*examples, *harmless])
    labels = np.append(np.ones(len(examples)), -np.ones(len(harmless)))
    other = coded(harmless[:: max(1, len(harmless) // LANDMARKS)])
    landmarks = np.concatenate([coded(insults[:INSULT_LANDMARKS]), other])
    values, vectors = np.linalg.eigh(similarity(landmarks, landmarks))
    root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    inputs = np.column_stack([similarity(words, landmarks) @ root, np.ones(len(words))])
    importance = np.where(labels > 0, len(labels) / (2 * len(examples)), len(labels) / (2 * len(harmless)))
    solution = np.zeros(inputs.shape[1])
    damping = np.full(len(solution), 1e-2 * len(labels) / 100)
    for _ in range(30):
        inside = labels * (inputs @ solution) < 1
        part = inputs[inside] * importance[inside, None]
        new = np.linalg.solve(part.T @ inputs[inside] + np.diag(damping), part.T @ labels[inside])
        if np.allclose(new, solution, atol=1e-8):
            break
        solution = new
    return ToxicityModel(_folded(landmarks, root @ solution[:-1]), float(solution[-1]))


def disguised(word: str) -> list[str]:
    """The word itself and with a character put in or covered, or a gap after every letter."""
    inner = range(1, len(word))
    return [word, ".".join(word), *(word[:i] + "." + word[i:] for i in inner), *(word[:i] + "." + word[i + 1 :] for i in inner)]


def insulting_words(found: pd.DataFrame) -> list[str]:
    """The words that toxic texts are toxic for, the most blamed first.

    ``found`` has a ``row`` and a ``word`` for each suspicious word of a text. Words share the
    blame for a text in proportion to what they are blamed for elsewhere, which is worked out in
    rounds. Words with less than two texts' blame are left out.
    """
    rows, words = pd.factorize(found["row"])[0], found["word"].astype("category")
    codes, blame = words.cat.codes.to_numpy(), np.ones(len(words.cat.categories))
    for _ in range(ROUNDS):
        share = blame[codes]
        share = share / np.maximum(np.bincount(rows, share), 1e-300)[rows]
        blame = np.bincount(codes, share, minlength=len(blame))
    names = words.cat.categories[blame >= 2]
    return [name for _, name in sorted(zip(-blame[blame >= 2], names, strict=True))]


def _suspect_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [sorted(suspects(text.as_py())) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["toxic"], pa.array(words, pa.list_(pa.string()))], names=["row", "toxic", "words"]
        )


def _sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``row``, ``toxic`` and ``text``: about ``ROWS_PER_LABEL`` different texts of each label at most.

    Copies of a text count once, with the label that most of them have; those of undecided texts go.
    Texts meet their labels as hashes, so that only those chosen are sent anywhere.
    """
    docs = docs.where("text IS NOT NULL").select("doc_id", "text", F.xxhash64("text").alias("row"))
    keyed = docs.select("doc_id", "row").join(labels.where("toxic IN (0, 1)").select("doc_id", "toxic"), "doc_id")
    label = F.when(F.avg("toxic") > 0.5, 1).when(F.avg("toxic") < 0.5, 0)
    texts = cut_lineage(keyed.groupBy("row").agg(label.alias("toxic"), F.min("doc_id").alias("doc_id")).where("toxic IS NOT NULL"))
    sizes = texts.groupBy("toxic").agg(F.count("*").alias("texts"))
    drawn = F.pmod(F.xxhash64("row"), F.lit(1 << 40)) < F.lit(float(ROWS_PER_LABEL << 40)) / F.col("texts")
    chosen = texts.join(F.broadcast(sizes), "toxic").where(drawn).select("row", "toxic", "doc_id")
    return docs.join(F.broadcast(chosen), ["doc_id", "row"]).select("row", "toxic", "text").dropDuplicates(["row"])


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from the ``text`` of ``docs`` and the ``toxic`` (0 or 1) of ``labels`` with the same ``doc_id``.

    Other labels and null texts are left out.

    At most about ``ROWS_PER_LABEL`` different texts of each label are used, chosen by a hash, and
    with the insults in them at most ``NEGATIVES`` harmless words and a quarter as many that look
    like insults. Of copies with different labels the majority counts. Returns None without texts of both
    labels or without words that set them apart.
    """
    sample = cut_lineage(_sample(docs, labels))
    words = cut_lineage(sample.mapInArrow(_suspect_rows, "row long, toxic int, words array<string>"))
    # Near copies count as one text that has the words of all.
    copies = near_duplicates(sample.select(F.col("row").alias("doc_id"), "text"), percent=80)
    copies = copies.select(F.col("doc_id").alias("row"), F.col("component_id").alias("first"))
    each = words.join(copies, "row").select(F.col("first").alias("row"), "toxic", F.explode("words").alias("word"))
    each = cut_lineage(each.distinct())
    totals = {row["toxic"]: row["n"] for row in each.groupBy("toxic").agg(F.countDistinct("row").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return None
    counts = each.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    counts = cut_lineage(counts)
    odds = (F.col("bad") / toxic) / ((F.col("good") + 0.5) / clean)
    suspicious = counts.where((F.col("bad") >= 2) & (odds >= 8)).select("word")
    insults = insulting_words(each.where("toxic = 1").select("row", "word").join(suspicious, "word").toPandas())
    if not insults:
        return None
    harmless = counts.where("bad = 0 OR good > 0").where(~F.col("word").isin(insults))
    drawn = harmless.orderBy(F.xxhash64("word"), "word").limit(NEGATIVES).toPandas()["word"]
    model = train_machine(insults, list(drawn))
    # Harmless words that look like insults teach the machine where to draw the line.
    close = harmless.where("good > 0").select("word", word_decision(F.col("word"), model).alias("decision"))
    close = close.orderBy(F.desc("decision"), "word").limit(NEGATIVES // 4).toPandas()["word"]
    model = train_machine(insults, list(dict.fromkeys([*close, *drawn])))
    worst = words.select("toxic", F.array_join("words", " ").alias("text"))
    worst = worst.select("toxic", worst_decision(F.col("text"), model).alias("decision")).toPandas()
    return _calibrated(model, worst["decision"].to_numpy(), worst["toxic"].to_numpy())


def _calibrated(model: ToxicityModel, decisions: np.ndarray, labels: np.ndarray) -> ToxicityModel:
    """Fit slope and shift by logistic regression, with targets that never reach 0 or 1."""
    inputs = np.column_stack([decisions, np.ones(len(decisions))])
    targets = np.where(labels == 1, 1 - 1 / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    solution = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ solution, -30, 30)))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        solution += np.clip(np.linalg.solve(curve, inputs.T @ (targets - chance) - 1e-3 * solution), -2, 2)
    model.slope, model.shift = map(float, solution)
    return model


def word_decision(word: Column, model: ToxicityModel) -> Column:
    """The machine's decision on single words."""
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def decide(words: pa.Array) -> pa.Array:
        return pa.array(sent.value.decide(words.to_pylist()).astype(np.float64))

    return decide(word)


def worst_decision(text: Column, model: ToxicityModel) -> Column:
    """The highest decision on any word of a text; -1 for texts without words."""
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def decide(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, float] = {}
        for batch in batches:
            worst = []
            for first in range(0, len(batch), 200):
                cut = [suspects(text.as_py()) for text in batch.slice(first, 200)]
                if len(known) > CACHE:
                    known.clear()
                new = [word for word in set().union(*cut) if word not in known]
                known.update(zip(new, sent.value.decide(new).tolist(), strict=True))
                worst += [max(map(known.__getitem__, words), default=-1.0) for words in cut]
            yield pa.array(worst, pa.float64())

    return decide(text)


def toxicity(text: Column, model: ToxicityModel | None) -> Column:
    """The probability that a text is toxic; 0 without a model. Null texts count as empty: they have no words."""
    if model is None:
        return F.lit(0.0)
    raised = F.lit(model.slope) * worst_decision(text, model) + F.lit(model.shift)
    return 1 / (1 + F.exp(-raised))

"""Count a text's tokens under a byte-pair encoding, without encoding it in full.

Texts are cut into pre-tokens, between which no merge can happen. The new ones
of a batch form a ragged array of symbols, and all of them are merged at the
same time: in each round every sequence applies its own lowest-rank pair. What is
left is the number of symbols per pre-token, and a text's count is their sum.
"""

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHE = 1_000_000
ROUND_SYMBOLS = 1 << 20


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies use for each byte: itself if visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(rest)}


class PairMerges:
    """The merges of a byte-level vocabulary whose words end in a marked symbol."""

    def __init__(self, model: dict) -> None:
        ids, end = model["vocab"], model.get("end_of_word_suffix") or ""
        letters = byte_letters()
        self.inner = np.array([ids[letters[b]] for b in range(256)])
        self.final = np.array([ids[letters[b] + end] for b in range(256)])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.width = max(ids.values()) + 1
        keys = np.array([ids[a] * self.width + ids[b] for a, b in pairs])
        # A pair that is listed twice counts with its last rank.
        order = np.lexsort((-np.arange(len(keys)), keys))
        order = order[np.append(True, np.diff(keys[order]) != 0)]
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; one past the last if there is no such merge."""
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], len(self.merged))

    def count(self, words: list[bytes]) -> np.ndarray:
        """How many symbols are left of each word, none of which is empty."""
        sizes = np.array([len(w) for w in words])
        owner = np.repeat(np.arange(len(words)), sizes)
        raw = np.frombuffer(b"".join(words), dtype=np.uint8)
        symbols = self.inner[raw]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.final[raw[ends]]
        left = sizes.copy()
        none = len(self.merged)
        while len(symbols) > 1:
            ranks = np.where(owner[1:] == owner[:-1], self.rank(symbols[:-1], symbols[1:]), none)
            least = np.full(len(words), none)
            np.minimum.at(least, owner[:-1], ranks)
            chosen = np.flatnonzero((ranks == least[owner[:-1]]) & (ranks < none))
            if not len(chosen):
                break
            # Of overlapping equal pairs, as in "aaa", the first, third... are merged.
            run = np.cumsum(np.append(True, np.diff(chosen) > 1)) - 1
            first = np.flatnonzero(np.append(True, np.diff(chosen) > 1))
            chosen = chosen[(np.arange(len(chosen)) - first[run]) % 2 == 0]
            symbols[chosen] = self.merged[ranks[chosen]]
            np.subtract.at(left, owner[chosen], 1)
            # Words without a merge in this round are done.
            active = least[owner] < none
            active[chosen + 1] = False
            symbols, owner = symbols[active], owner[active]
        return left


class TokenCounter:
    """Counts the tokens of whole texts for a tokenizer in its JSON form."""

    def __init__(self, tokenizer: str) -> None:
        parts = json.loads(tokenizer)
        self.merges = PairMerges(parts["model"])
        self.normalizer = Tokenizer.from_str(tokenizer).normalizer
        splits = [p for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.words = regex.compile(splits[0]["pattern"]["Regex"])
        specials = [t["content"] for t in parts["added_tokens"] if t["special"]]
        self.specials = regex.compile("|".join(map(regex.escape, specials))) if specials else None
        self.known: dict[str, int] = {}

    def cut(self, text: str) -> tuple[int, list[str]]:
        """The number of special tokens that the text spells out, and the pre-tokens of the rest."""
        rest = self.specials.split(text) if self.specials else [text]
        words = []
        for part in rest:
            words += self.words.findall(self.normalizer.normalize_str(part))
        return len(rest) - 1, words

    def learn(self, chunks: set[str]) -> None:
        """Count the tokens of chunks of text without a space, within which all merges lie."""
        cuts = [self.cut(chunk) for chunk in chunks]
        words = list({word for _, own in cuts for word in own})
        counts: dict[str, int] = {}
        for part in _portions(words):
            counts.update(zip(part, self.merges.count([w.encode() for w in part]).tolist(), strict=True))
        for chunk, (special, own) in zip(chunks, cuts, strict=True):
            self.known[chunk] = special + sum(map(counts.__getitem__, own))

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        cut = [text.split(" ") for text in texts]
        if len(self.known) > CACHE:
            self.known.clear()
        self.learn({chunk for chunk in set().union(*cut) if chunk not in self.known})
        return [sum(map(self.known.__getitem__, chunks)) for chunks in cut]


@lru_cache(maxsize=1)
def _counter(tokenizer: str) -> TokenCounter:
    """One counter per worker process, whose counts serve all its tasks."""
    return TokenCounter(tokenizer)


def _portions(words: list[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for word in words:
        part.append(word)
        size += len(word)
        if size > ROUND_SYMBOLS:
            yield part
            part, size = [], 0
    if part:
        yield part


def token_count(text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of each whole text; null counts as empty.

    ``tokenizer_file`` is read on the driver and sent to the tasks. Begin and end tokens aren't
    counted; special tokens that a text spells out count as one each.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = SparkSession.active().sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(tokenizer.value)
        for batch in batches:
            counts = []
            for first in range(0, len(batch), 200):
                counts += counter.count([t or "" for t in batch.slice(first, 200).to_pylist()])
            yield pa.array(counts, pa.int64())

    return count(text)

"""Token ids of many texts at once, encoding each distinct pre-token only once.

Texts are cut into pre-tokens, between which no merge can happen, on the bytes of
a whole column. Arrow numbers the distinct ones, and numpy merges all of these
at the same time. Stretches without white space that hold unusual characters or a
special token are handed to the tokenizers library whole, each distinct one once.
"""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from recordfold.llm.token_counts import PairMerges
from recordfold.llm.words import LOWER_CASE, byte_table, raw_texts

WORDS_AT_ONCE = 1 << 16

_SLOTS = 20
_SPACE = byte_table((0x20, 0x20), (0x09, 0x0A), (0x0D, 0x0D))
_DIGIT = byte_table((0x30, 0x39))
# ASCII letters, and all bytes of letters from U+00C0 to U+024F.
_LETTER = byte_table((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
# Bytes that occur only in control characters and outside of U+00C0 to U+024F.
_UNUSUAL = ~_SPACE & byte_table((0x00, 0x1F), (0x7F, 0x7F), (0xC0, 0xC2), (0xCA, 0xFF))
# The times and division signs aren't letters, and the dotted capital I gets longer in lower case.
_EXCEPTIONS = ((0xC3, 0x97), (0xC3, 0xB7), (0xC4, 0xB0))
# English contractions, which begin a pre-token of their own behind a letter, digit or space.
_SHORT, _LONG = np.frombuffer(b"stmd", dtype=np.uint8), (b"re", b"ve", b"ll")


class PairTable:
    """The rank of each mergeable pair, by a hash of the pair; ``none`` for other pairs."""

    def __init__(self, merges: PairMerges) -> None:
        self.width, self.none = merges.width, len(merges.merged)
        places = self._place(merges.keys)
        self.keys = np.full(1 << _SLOTS, -1)
        self.keys[places] = merges.keys
        self.ranks = np.full(1 << _SLOTS, self.none)
        self.ranks[places] = merges.ranks
        # Pairs that lost their place to another one.
        lost = self.keys[places] != merges.keys
        self.lost_keys, self.lost_ranks = merges.keys[lost], merges.ranks[lost]
        self.taken = np.zeros(1 << _SLOTS, dtype=bool)
        self.taken[places[lost]] = True

    @staticmethod
    def _place(keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.width + right
        places = self._place(wanted)
        hit = self.keys[places] == wanted
        ranks = np.where(hit, self.ranks[places], self.none)
        again = np.flatnonzero(self.taken[places] & ~hit)
        if len(again):
            at = np.minimum(np.searchsorted(self.lost_keys, wanted[again]), len(self.lost_keys) - 1)
            same = self.lost_keys[at] == wanted[again]
            ranks[again[same]] = self.lost_ranks[at[same]]
        return ranks


class TokenEncoder:
    """Encodes whole columns of text, for a byte-level tokenizer in its JSON form that ignores case."""

    def __init__(self, tokenizer: str) -> None:
        parts = json.loads(tokenizer)
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.merges = PairMerges(parts["model"])
        self.pairs = PairTable(self.merges)
        self.specials = [token["content"].encode() for token in parts["added_tokens"]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin; null counts as empty."""
        raw, offsets = raw_texts(texts)
        edges = offsets - offsets[0]
        raw = raw[offsets[0] : offsets[-1]]
        if not len(raw):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(edges), dtype=np.int64)
        begins, unusual = self.cut(raw, edges)
        filled = ~_SPACE[raw]
        starts = np.flatnonzero(begins)
        ends = np.append(0, np.cumsum(np.add.reduceat(filled, starts, dtype=np.int64)))
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(raw[filled])]
        )
        coded = words.dictionary_encode()
        numbers = coded.indices.to_numpy()
        odd = np.zeros(len(coded.dictionary), dtype=bool)
        odd[numbers] = unusual[starts]
        flat, ends = ragged_rows(*self.learn(coded.dictionary.cast(pa.large_string()).to_pylist(), odd), numbers)
        return flat, ends[np.searchsorted(starts, edges)]

    def cut(self, raw: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pre-tokens begin, and which bytes lie in stretches for the library."""
        space, letter = _SPACE[raw], _LETTER[raw]
        symbol = ~(space | letter | _DIGIT[raw])
        first = np.zeros(len(raw) + 1, dtype=bool)
        first[edges] = True
        first = first[:-1]
        before = {kind: np.append(False, of[:-1]) & ~first for kind, of in (("letter", letter), ("symbol", symbol))}
        begins = ~space & ~(letter & before["letter"]) & ~(symbol & before["symbol"])
        low = LOWER_CASE[raw]
        quotes = np.flatnonzero((raw == ord("'")) & begins)
        # The text after a quote may end first.
        after = np.append(low, [0, 0])[quotes[:, None] + [1, 2]]
        ended = np.append(first, [True, True])[quotes[:, None] + [1, 2]]
        size = np.where(np.isin(after[:, 0], _SHORT), 1, 0)
        for letters in _LONG:
            size[(after == np.frombuffer(letters, dtype=np.uint8)).all(axis=1) & ~ended[:, 1]] = 2
        size[ended[:, 0]] = 0
        quotes, size = quotes[size > 0], size[size > 0]
        begins[quotes + 1] = False
        behind = quotes + size + 1
        behind = behind[behind < len(raw)]
        begins[behind] |= letter[behind]
        # Unusual stretches reach from one white space or text to the next.
        odd = _UNUSUAL[raw]
        for one, two in _EXCEPTIONS:
            odd[:-1] |= (raw[:-1] == one) & (raw[1:] == two)
        if self.specials:
            odd[:-1] |= (raw[:-1] == self.specials[0][0]) & (raw[1:] == self.specials[0][1])
        stretch = np.flatnonzero(~space & (np.append(True, space[:-1]) | first))
        if odd.any():
            found = np.unique(np.searchsorted(stretch, np.flatnonzero(odd), side="right") - 1)
            change = np.zeros(len(raw) + 1, dtype=np.int8)
            change[stretch[found]] += 1
            change[np.append(stretch, len(raw))[found + 1]] -= 1
            odd = np.cumsum(change[:-1], dtype=np.int8) > 0
            begins &= ~odd
            begins[stretch[found]] = True
        return begins, odd

    def learn(self, words: list[str], odd: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct pre-tokens and of ``odd`` stretches in a row, and their bounds."""
        flat, bounds = self.merge(["" if whole else word.lower() for word, whole in zip(words, odd, strict=True)])
        odd = np.flatnonzero(odd)
        if len(odd):
            own = self.tokenizer.encode_batch_fast([words[i] for i in odd], add_special_tokens=False)
            ids = [np.array(of.ids, dtype=np.uint32) for of in own]
            sizes = np.diff(bounds)
            sizes[odd] = [len(of) for of in ids]
            flat = np.insert(flat, np.repeat(bounds[odd], sizes[odd]), np.concatenate(ids))
            bounds = np.append(0, np.cumsum(sizes))
        return flat, bounds

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words in a row, and where each word's ids begin."""
        parts = [self._merge([w.encode() for w in words[i : i + WORDS_AT_ONCE]]) for i in range(0, len(words), WORDS_AT_ONCE)]
        flat = np.concatenate([np.zeros(0, dtype=np.uint32), *(ids for ids, _ in parts)])
        sizes = np.concatenate([np.zeros(1, dtype=np.int64), *(own for _, own in parts)])
        return flat, np.cumsum(sizes)

    def _merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge every word's lowest-rank pair at the same time, until none is left."""
        none, merges = self.pairs.none, self.merges
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        word = np.flatnonzero(sizes)
        count, sizes = len(words), sizes[word]
        raw = np.frombuffer(b"".join(words), dtype=np.uint8)
        symbols, ends = merges.inner[raw], np.cumsum(sizes) - 1
        symbols[ends] = merges.final[raw[ends]]
        ranks = np.full(len(symbols), none)
        ranks[:-1] = self.pairs.rank(symbols[:-1], symbols[1:])
        ranks[ends] = none
        done, owners = [], []
        while len(symbols):
            starts = np.append(0, np.cumsum(sizes)[:-1])
            least = np.minimum.reduceat(ranks, starts)
            # Words without a merge in this round are done.
            active = least < none
            if not active.all():
                kept = np.repeat(active, sizes)
                done.append(symbols[~kept])
                owners.append(np.repeat(word[~active], sizes[~active]))
                symbols, ranks, sizes, word, least = symbols[kept], ranks[kept], sizes[active], word[active], least[active]
                if not len(symbols):
                    break
            chosen = np.flatnonzero(ranks == np.repeat(least, sizes))
            if (np.diff(chosen) == 1).any():
                # Of overlapping equal pairs, as in "aaa", the first, third... are merged.
                begins = np.append(True, np.diff(chosen) > 1)
                chosen = chosen[(np.arange(len(chosen)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]) % 2 == 0]
            symbols[chosen] = merges.merged[ranks[chosen]]
            gone = np.zeros(len(symbols), dtype=bool)
            gone[chosen + 1] = True
            sizes -= np.add.reduceat(gone, np.append(0, np.cumsum(sizes)[:-1]), dtype=np.int64)
            symbols, ranks = symbols[~gone], ranks[~gone]
            # Only the pairs around a merged symbol have changed.
            merged = chosen - np.arange(len(chosen))
            last = np.zeros(len(symbols), dtype=bool)
            last[np.cumsum(sizes) - 1] = True
            changed = np.concatenate([merged, merged[merged > 0] - 1])
            changed = changed[~last[changed]]
            ranks[merged] = none
            ranks[changed] = self.pairs.rank(symbols[changed], symbols[changed + 1])
        owner = np.concatenate([np.zeros(0, dtype=np.int64), *owners])
        flat = np.concatenate([np.zeros(0, dtype=np.int64), *done])[np.argsort(owner, kind="stable")]
        return flat.astype(np.uint32), np.bincount(owner, minlength=count)


def ragged_rows(flat: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given rows of a ragged array in a row, and their bounds."""
    sizes = bounds[rows + 1] - bounds[rows]
    ends = np.append(0, np.cumsum(sizes))
    return flat[np.repeat(bounds[rows] - ends[:-1], sizes) + np.arange(ends[-1])], ends

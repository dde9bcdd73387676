"""Fill-in-the-middle texts: cut a text in three and move its middle to the end.

Cuts fall between units: a unit is a run of ASCII letters or any other single
character, so no word is torn. A text is divided into blocks of ``BLOCK`` bytes.
A Fenwick tree holds how many units and how many characters begin in each block.
Descending it by halved steps finds the block of a cut in logarithmic time; only
that block is looked at again for the exact place.
"""

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from recordfold.llm.words import byte_table

BLOCK = 1024
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

# In percent: texts left as they are, and, of the others, those with the suffix first.
PLAIN_SHARE = 10
SUFFIX_FIRST_SHARE = 20

_LETTER = byte_table((0x41, 0x5A), (0x61, 0x7A))
# Bytes of UTF-8 that begin a character.
_BEGINS = ~byte_table((0x80, 0xBF))


def begun_units(raw: np.ndarray, inside_word: bool = False) -> np.ndarray:
    """Which bytes begin a unit; ``inside_word`` tells whether a letter stands before the first."""
    letter = _LETTER[raw]
    after_letter = np.empty_like(letter)
    after_letter[:1] = inside_word
    after_letter[1:] = letter[:-1]
    return _BEGINS[raw] & ~(letter & after_letter)


class Place(NamedTuple):
    """A cut: the bytes and the characters before it."""

    byte: int
    chars: int


class BlockTree:
    """The units and characters of a text, summed over blocks of bytes in a Fenwick tree."""

    def __init__(self, text: bytes) -> None:
        self.raw = np.frombuffer(text, dtype=np.uint8)
        edges = np.arange(0, len(self.raw), BLOCK)
        begun = np.stack([begun_units(self.raw), _BEGINS[self.raw]]).astype(np.int64)
        sums = np.zeros((len(edges) + 1, 2), dtype=np.int64)
        if len(edges):
            np.cumsum(np.add.reduceat(begun, edges, axis=1).T, axis=0, out=sums[1:])
        self.units, self.chars = map(int, sums[-1])
        # Node i covers as many blocks before it as its lowest bit says.
        node = np.arange(len(edges) + 1)
        self.tree = (sums - sums[node & (node - 1)]).tolist()

    def place(self, units: int) -> Place:
        """The place after the first ``units`` units."""
        blocks, at, chars, left = len(self.tree) - 1, 0, 0, units
        step = 1 << blocks.bit_length()
        while step := step >> 1:
            if at + step <= blocks and self.tree[at + step][0] <= left:
                at += step
                left -= self.tree[at][0]
                chars += self.tree[at][1]
        if at == blocks:
            return Place(len(self.raw), chars)
        first = at * BLOCK
        block = self.raw[first : first + BLOCK]
        inside = int(np.flatnonzero(begun_units(block, bool(first and _LETTER[self.raw[first - 1]])))[left])
        return Place(first + inside, chars + int(_BEGINS[block[:inside]].sum()))


class Arranged(NamedTuple):
    """A text made ready for training; the counts of characters are None for plain texts."""

    n_units: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: bytes


def arranged(text: bytes, key: str) -> Arranged:
    """The text in one of three forms, which ``key`` decides.

    ``plain`` is the text itself; ``psm`` is prefix, suffix, middle and ``spm`` suffix, prefix,
    middle, each after its mark. Texts that are empty or hold a mark stay plain.
    """
    tree = BlockTree(text)
    digest = sha256(key.encode()).digest()
    draws = [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]
    marked = any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or draws[2] % 100 >= 100 - PLAIN_SHARE:
        return Arranged(tree.units, "plain", None, None, text)
    first, last = map(tree.place, sorted(draw % (tree.units + 1) for draw in draws[:2]))
    prefix = PREFIX + text[: first.byte]
    suffix = SUFFIX + text[last.byte :]
    middle = MIDDLE + text[first.byte : last.byte]
    form = "spm" if draws[3] % 100 < SUFFIX_FIRST_SHARE else "psm"
    output = suffix + prefix + middle if form == "spm" else prefix + suffix + middle
    return Arranged(tree.units, form, first.chars, last.chars - first.chars, output)


def restored(output: bytes, form: str) -> bytes:
    """The text that ``arranged`` has turned into ``output``."""
    if form == "plain":
        return output
    opening, second = (SUFFIX, PREFIX) if form == "spm" else (PREFIX, SUFFIX)
    # No mark occurs in the text, so the first one of each kind is that which was put in.
    one, rest = output[len(opening) :].split(second, 1)
    other, middle = rest.split(MIDDLE, 1)
    return other + middle + one if form == "spm" else one + middle + other


_FIELDS = "n_units long, form string, prefix_chars long, middle_chars long, output string"


def fill_in_middle(text: Column, key: Column, digest: bool = False) -> Column:
    """A struct column with each whole text made ready for training.

    Fields: ``n_units``, ``form`` (``plain``, ``psm`` or ``spm``), ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``. With ``digest``, ``output`` is a SHA-256 digest
    and ``restored`` another, of the text rebuilt from the output. Equal texts with equal
    keys give equal results. Null texts count as empty, null keys as "".
    """
    names = [field.split(" ")[0] for field in _FIELDS.split(", ")]

    @F.arrow_udf(f"{_FIELDS}, restored string" if digest else _FIELDS)
    def fill(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for texts, keys in batches:
            rows = []
            for own, its_key in zip(texts, keys.to_pylist(), strict=True):
                row = arranged((own.as_py() or "").encode(), its_key or "")
                if digest:
                    again = sha256(restored(row.output, row.form)).hexdigest()
                    rows.append((*row[:4], sha256(row.output).hexdigest(), again))
                else:
                    rows.append((*row[:4], row.output.decode()))
            columns = list(zip(*rows, strict=True)) or [()] * (len(kinds) + digest)
            yield pa.StructArray.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, [*kinds, pa.string()][: len(columns)], strict=True)],
                names=[*names, "restored"][: len(columns)],
            )

    return fill(text, key)


def restored_text(output: Column, form: Column) -> Column:
    """The texts that ``fill_in_middle`` has rearranged; null for null."""

    @F.arrow_udf("string")
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        pairs = zip(outputs.to_pylist(), forms.to_pylist(), strict=True)
        return pa.array([None if own is None else restored(own.encode(), form).decode() for own, form in pairs], pa.string())

    return restore(output, form)

"""Encode texts with a SentencePiece model, and decode them again.

If no piece of the model has a white-space marker after another character, no
piece can cross from one marked word into the next. Each distinct marked word is
then segmented once, and a text's ids are those of its words in order. For other
models, and for those that change texts before segmenting them, a whole text
counts as one word.
"""

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

CACHE = 200_000
MARK = "▁"
MARKED_WORD = re.compile(f"[ {MARK}]+[^ {MARK}]*")
PROBE = "a  b\tﬁⅣ é  x "


class PieceTable:
    """The ids and the decoded text of each distinct marked word, by the word without its first marker."""

    def __init__(self, model: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        crossing = any(MARK in piece.lstrip(MARK) for piece in pieces)
        same = self.model.decode(self.model.encode(PROBE)) == PROBE
        self.by_word = same and not crossing and self.model.encode("a", out_type=str)[0][0] == MARK
        self.end = str(self.model.eos_id())
        # What each id stands for, where that doesn't depend on its neighbours.
        self.text = [
            None if self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i)
            else self.model.id_to_piece(i).replace(MARK, " ")
            for i in range(self.model.get_piece_size())
        ]
        self.known: dict[str, str] = {}
        # Words that decode to something else than themselves.
        self.changed: dict[str, str] = {}

    def words(self, text: str) -> list[str]:
        """A text's marked words, each without its first marker."""
        if not text:
            return []
        if not self.by_word:
            return [text]
        if text[0] == " " or "  " in text or MARK in text:
            return [word[1:] for word in MARKED_WORD.findall(" " + text)]
        return text.split(" ")

    def decode(self, ids: list[int]) -> str:
        """The text of one word, without its first marker."""
        try:
            return "".join([self.text[i] for i in ids])[1:]
        except TypeError:
            return self.model.decode(ids)

    def learn(self, words: set[str]) -> None:
        """Segment words that aren't in the table yet."""
        new = [word for word in words if word not in self.known]
        for word, ids in zip(new, self.model.encode(new, num_threads=1), strict=True):
            # A marker alone stands for a space with nothing behind it.
            ids = ids if word else [self.model.piece_to_id(MARK)]
            self.known[word] = " ".join(map(str, ids))
            if (decoded := self.decode(ids)) != word:
                self.changed[word] = decoded

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """Each text's ids with the end id, joined by spaces, and the decoded text."""
        cut = [self.words(text) for text in texts]
        if len(self.known) > CACHE:
            self.known.clear()
            self.changed.clear()
        self.learn(set().union(*cut))
        for words in cut:
            decoded = [self.changed.get(word, word) for word in words] if self.changed else words
            yield " ".join([*map(self.known.__getitem__, words), self.end]), " ".join(decoded)


def encode_pieces(text: Column, model_file: str, digest: bool = False) -> Column:
    """A struct column with each whole text's ids, end id included, and what they decode to.

    Fields: ``n_tokens``, ``ids`` (decimal, joined by one space) and ``decoded``; with ``digest``
    the last two are SHA-256 digests of these texts. ``model_file`` is read on the driver and sent
    to the tasks. Null counts as empty: only the end id, and an empty text.
    """
    with open(model_file, "rb") as file:
        model = SparkSession.active().sparkContext.broadcast(file.read())

    @F.arrow_udf("n_tokens long, ids string, decoded string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = PieceTable(model.value)
        for part in (batch.slice(first, 200) for batch in batches for first in range(0, len(batch), 200)):
            counts, ids, decoded = [], [], []
            for own, text in table.encode([t or "" for t in part.to_pylist()]):
                counts.append(own.count(" ") + 1)
                ids.append(sha256(own.encode()).hexdigest() if digest else own)
                decoded.append(sha256(text.encode()).hexdigest() if digest else text)
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                names=["n_tokens", "ids", "decoded"],
            )
        # Worker processes live on between tasks; Arrow would keep its free buffers.
        pa.default_memory_pool().release_unused()

    return encode(text)

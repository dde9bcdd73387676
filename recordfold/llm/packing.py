"""Pack examples into training sequences by vector bin packing.

A sequence has three limits at once: tokens, segments (the pieces in it) and
tokens that bear loss. One sequence is filled after the other: of the examples
that still fit, the next one is that whose demands have the greatest dot product
with the room left, each limit weighted by how scarce it is. Examples of equal
demands form one class, so a choice looks at classes, not at examples.

Examples are packed where they are read, without a shuffle. Only the unfinished
sequence goes from one batch of a task to the next.
"""

from collections.abc import Iterator
from typing import Any, NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordfold.llm.token_ids import TokenEncoder
from recordfold.llm.words import smaller_batches

BATCH_BYTES = 24 << 20
_LOSS_BITS = 32


class Limits(NamedTuple):
    """What a sequence can hold."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048


class Part(NamedTuple):
    """``length`` tokens of an example from ``start`` on, of which the last ``loss`` bear loss."""

    example: int
    start: int
    length: int
    loss: int


class Pool:
    """Examples that wait for a place, in classes of equal demands, those with most tokens last."""

    def __init__(self, tokens: np.ndarray, loss: np.ndarray, limits: Limits) -> None:
        self.sizes, self.done = tokens.tolist(), [0] * len(tokens)
        self.classes, of = np.unique((tokens << _LOSS_BITS) + loss, return_inverse=True)
        order = np.argsort(of, kind="stable")
        edges = np.searchsorted(of[order], np.arange(len(self.classes) + 1))
        self.waiting = [order[a:b].tolist() for a, b in zip(edges[:-1], edges[1:], strict=True)]
        # How scarce each limit is: its share of what all examples ask for, per unit squared.
        asked = np.array([tokens.sum() / limits.tokens, len(tokens) / limits.segments, loss.sum() / limits.loss_tokens])
        self.weights = asked / max(asked.sum(), 1e-9) / np.square(np.array(limits, dtype=float))

    def _out(self, place: int) -> Part:
        tokens, loss = divmod(int(self.classes[place]), 1 << _LOSS_BITS)
        example = self.waiting[place].pop()
        if not self.waiting[place]:
            del self.waiting[place]
            self.classes = np.delete(self.classes, place)
        return Part(example, self.done[example], tokens, loss)

    def best(self, room: Limits) -> Part | None:
        """The example that fits best, taken out of the pool, or None if none fits in whole."""
        fitting = self.classes[: np.searchsorted(self.classes, (room.tokens + 1) << _LOSS_BITS)]
        if not len(fitting) or not room.segments:
            return None
        tokens, loss = fitting >> _LOSS_BITS, fitting & ((1 << _LOSS_BITS) - 1)
        by_tokens, by_segments, by_loss = self.weights * room
        value = np.where(loss <= room.loss_tokens, tokens * by_tokens + by_segments + loss * by_loss, -1.0)
        place = len(value) - 1 - int(np.argmax(value[::-1]))
        return self._out(place) if value[place] >= 0 else None

    def cut(self, room: Limits) -> Part | None:
        """As much as there is room for of the example with most tokens left; the rest goes on waiting."""
        if not self.waiting or not min(room):
            return None
        whole = self._out(len(self.classes) - 1)
        quiet = whole.length - whole.loss
        length = min(room.tokens, quiet + room.loss_tokens, whole.length)
        loss = max(0, length - quiet)
        self.done[whole.example] += length
        if length < whole.length:
            rest = ((whole.length - length) << _LOSS_BITS) + whole.loss - loss
            place = int(np.searchsorted(self.classes, rest))
            if place == len(self.classes) or self.classes[place] != rest:
                self.classes = np.insert(self.classes, place, rest)
                self.waiting.insert(place, [])
            self.waiting[place].append(whole.example)
        return Part(whole.example, whole.start, length, loss)


class Piece(NamedTuple):
    """A part of an example with its tokens; the last ``loss`` of them bear loss."""

    example: Any
    start: int
    ids: np.ndarray
    loss: int
    of_tokens: int


def power_cut(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """The same tokens in sequences whose lengths are different powers of two."""
    left = sum(len(piece.ids) for piece in pieces)
    while left:
        room, own = 1 << (left.bit_length() - 1), []
        left -= room
        while room:
            piece = pieces.pop(0)
            here, rest = piece.ids[:room], piece.ids[room:]
            quiet = len(piece.ids) - piece.loss
            own.append(piece._replace(ids=here, loss=max(0, len(here) - quiet)))
            if len(rest):
                pieces.insert(0, piece._replace(start=piece.start + room, ids=rest, loss=min(piece.loss, len(rest))))
            room -= len(here)
        yield own


class Packer:
    """Fills one sequence after the other from batches of examples."""

    def __init__(self, limits: Limits, fill: bool) -> None:
        self.limits, self.fill = limits, fill
        self.pieces: list[Piece] = []
        self.room = limits

    def close(self) -> Iterator[list[Piece]]:
        """End the open sequence; one with room left is cut into powers of two, if examples may be cut."""
        pieces, self.pieces = self.pieces, []
        if pieces and self.fill and self.room.tokens:
            yield from power_cut(pieces)
        elif pieces:
            yield pieces
        self.room = self.limits

    def add(self, names: list, flat: np.ndarray, bounds: np.ndarray, loss: np.ndarray) -> Iterator[list[Piece]]:
        """Pack all examples of a batch; yields the sequences that are complete."""
        pool = Pool(np.diff(bounds), loss, self.limits)
        while pool.waiting:
            part = pool.best(self.room)
            if part is None and (self.fill or not self.pieces):
                part = pool.cut(self.room)
            if part is None:
                yield from self.close()
                continue
            first = bounds[part.example] + part.start
            ids = flat[first : first + part.length].copy()
            self.pieces.append(Piece(names[part.example], part.start, ids, part.loss, pool.sizes[part.example]))
            tokens, segments, loss_tokens = self.room
            self.room = Limits(tokens - part.length, segments - 1, loss_tokens - part.loss)
            if not self.room.tokens:
                yield from self.close()


def _with_end(encoder: TokenEncoder, batch: pa.RecordBatch, end_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of prompt and text with the end id, their bounds, and how many of each bear loss."""
    flat, bounds = encoder.encode(batch["text"])
    flat, loss = np.insert(flat, bounds[1:], end_id), np.diff(bounds) + 1
    bounds = bounds + np.arange(len(bounds))
    if "prompt" in batch.schema.names:
        asked, edges = encoder.encode(batch["prompt"])
        flat = np.insert(flat, np.repeat(bounds[:-1], np.diff(edges)), asked)
        bounds = bounds + edges
    return flat, bounds, loss


def pack_examples(
    examples: DataFrame, tokenizer_file: str, limits: Limits = Limits(), end_id: int = 1, fill: bool = True, digest: bool = False
) -> DataFrame:
    """Place every token of ``examples`` in exactly one sequence.

    ``examples`` has ``doc_id``, ``text`` and, for instruction data, ``prompt``, whose tokens come
    first and bear no loss; other columns are ignored. Each example ends with ``end_id``. Null texts
    and prompts count as empty. Returns a row per piece: ``doc_id``, ``start`` and ``length`` in its
    example's tokens, ``ids`` (with ``digest`` their CRC-32 as ``ids_crc32``), ``doc_tokens`` (the
    example's), ``sequence_id``, ``offset`` there, and ``loss_tokens``.

    With ``fill`` the room that no example fits is filled with a part of one, and what a task has
    left over forms sequences whose lengths are powers of two, which need no padding. Otherwise
    only examples beyond a whole sequence are cut.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = examples.sparkSession.sparkContext.broadcast(file.read())
    id_type = examples.schema["doc_id"].dataType.simpleString()
    ids_field = "ids_crc32 long" if digest else "ids array<int>"
    schema = (
        f"doc_id {id_type}, start long, length long, {ids_field}, doc_tokens long, "
        "sequence_id long, offset long, loss_tokens long"
    )

    def rows(sequences: Iterator[list[Piece]], numbers: Iterator[int], doc_ids: pa.DataType) -> Iterator[pa.RecordBatch]:
        out = []
        for pieces, number in zip(sequences, numbers):
            offset = 0
            for piece in pieces:
                ids = crc32(piece.ids.tobytes()) if digest else piece.ids.astype(np.int32)
                out.append((piece.example, piece.start, len(piece.ids), ids, piece.of_tokens, number, offset, piece.loss))
                offset += len(piece.ids)
        columns = list(zip(*out, strict=True)) or [()] * 8
        kinds = [doc_ids, *[pa.int64()] * 2, pa.int64() if digest else pa.list_(pa.int32()), *[pa.int64()] * 4]
        names = [field.split(" ")[0] for field in schema.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = TokenEncoder(tokenizer.value), Packer(limits, fill)
        first = TaskContext.get().partitionId() << 40
        numbers, kind = iter(range(first, first + (1 << 40))), pa.null()
        for batch in batches:
            kind = batch["doc_id"].type
            for part in smaller_batches(batch, BATCH_BYTES):
                flat, bounds, loss = _with_end(encoder, part, end_id)
                yield from rows(packer.add(part["doc_id"].to_pylist(), flat, bounds, loss), numbers, kind)
        if packer.pieces:
            yield from rows(packer.close(), numbers, kind)
        pa.default_memory_pool().release_unused()

    wanted = [F.col(c) for c in ("doc_id", "text", "prompt") if c in examples.columns]
    return examples.select(*wanted).mapInArrow(pack, schema)

"""Mine the collocations of each language: phrases whose words belong together.

Frequent phrases are found by Toivonen's method. A sample of the documents
proposes phrases, at a lowered threshold. One pass over all documents then counts
the proposed phrases and their negative border: phrases that weren't proposed
although all their parts were. A border phrase that turns out to be frequent may
be part of longer ones that nobody has counted. A further pass then counts all that
it makes possible, at any length, which closes the search: no phrase is missed,
whatever the sample holds.

These passes compare phrases by 64-bit names. What is proposed goes to the tasks as
a table of at most ``2 ** TABLE_BITS`` bits, whatever the size of the corpus: phrases
that share a bit with a proposed one are merely counted without need. A last pass
fetches the text of each frequent phrase from the few documents that its count names.
"""

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordfold.llm.words import Words, byte_table, mix, smaller_batches, word_blocks
from recordfold.session import cut_lineage

LENGTHS = range(1, 5)
SAMPLE = 0.125
TABLE_BITS = 27
PART_BITS = 16
BATCH_BYTES = 8 << 20
HELD_PHRASES = 1 << 20
ROWS = 1 << 16

_ENDS = [(ord(c), ord(c)) for c in ".,;:!?"]
_ENDS_PIECE = byte_table((0x0A, 0x0D), *_ENDS)
_IN_WORD = ~byte_table((0x20, 0x20), (0x09, 0x0D), *_ENDS)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class PhraseTable:
    """A set of phrase names that may hold a few more than were put in."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bits, self.shift = bits, 65 - (8 * len(bits)).bit_length()

    @classmethod
    def of(cls, phrases: DataFrame, bits: int | None = None) -> "PhraseTable":
        """The table of the column ``phrase`` with ``2 ** bits`` bits; by default about 16 for each phrase."""
        bits = bits or max(10, min(TABLE_BITS, phrases.count().bit_length() + 4))
        part = min(bits, PART_BITS)

        def packed(phrases: pa.Table) -> pa.Table:
            slots = phrases["phrase"].to_numpy().view(np.uint64) >> np.uint64(64 - bits)
            held = np.zeros(1 << part, dtype=bool)
            held[slots & np.uint64((1 << part) - 1)] = True
            first = int(slots[0] >> np.uint64(part)) << (part - 3)
            return pa.table({"first": pa.array([first]), "bits": pa.array([np.packbits(held, bitorder="little").tobytes()])})

        parts = phrases.groupBy(F.shiftrightunsigned(F.shiftrightunsigned("phrase", 64 - bits), part).alias("part"))
        table = np.zeros(1 << (bits - 3), dtype=np.uint8)
        for row in parts.applyInArrow(packed, "first long, bits binary").collect():
            table[row["first"] : row["first"] + len(row["bits"])] = np.frombuffer(row["bits"], dtype=np.uint8)
        return cls(table)

    @property
    def size(self) -> int:
        return 64 - self.shift

    def __or__(self, other: "PhraseTable") -> "PhraseTable":
        return PhraseTable(self.bits | other.bits)

    def has(self, names: np.ndarray) -> np.ndarray:
        slots = names >> np.uint64(self.shift)
        return (self.bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 > 0


class Phrases(NamedTuple):
    """All phrases of ``length`` words in a block that begin at the words ``first``."""

    length: int
    first: np.ndarray
    names: np.ndarray


def phrases(
    block: Words, salts: np.ndarray, parts: PhraseTable | None, before: PhraseTable | None = None, lengths: range = LENGTHS
) -> Iterator[Phrases]:
    """The phrases of a block that can be frequent if no others than those in ``parts`` are known to be.

    That is so if its two parts with one word less are in ``parts``, or are returned themselves.
    Without ``parts`` all phrases are returned. Left out are those whose parts of any length are all in
    ``before``, and those of other ``lengths``. ``salts`` has a number per text of the block; phrases of
    different numbers have different names.
    """
    texts = np.repeat(np.arange(len(salts)), block.counts())
    words = block.hashes()
    # Words of one piece have the same number of texts and piece ends before them.
    piece = np.cumsum(_ENDS_PIECE[block.raw])[block.starts] + texts
    first, names = np.arange(len(words)), mix(words ^ salts[texts])
    old = np.full(len(words), before is not None)
    for length in range(1, lengths.stop):
        old |= length < lengths.start
        if length in lengths:
            yield Phrases(length, first[~old], names[~old])
        if length + 1 == lengths.stop or not len(first):
            return
        known = parts.has(names) if parts else np.ones(len(names), dtype=bool)
        if before or lengths.start > 1:
            known |= ~old
        follows = (first[1:] == first[:-1] + 1) & known[1:] & known[:-1]
        follows &= first[:-1] + length < len(piece)
        follows &= piece[first[:-1]] == piece[np.minimum(first[:-1] + length, len(piece) - 1)]
        at = np.flatnonzero(follows)
        old &= before.has(names) if before else False
        old = old[at] & old[at + 1]
        first = first[at]
        names = mix(names[at] * _FACTOR + words[first + length])


def _salts(langs: pa.Array) -> np.ndarray:
    coded = langs.dictionary_encode()
    known = [int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()) for lang in coded.dictionary.to_pylist()]
    return np.array(known, dtype=np.uint64)[coded.indices.to_numpy()]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, pa.Array]]:
    """Blocks of words, each with the languages of its texts."""
    for batch in batches:
        for part in smaller_batches(batch, BATCH_BYTES):
            for block in word_blocks(part["text"], _IN_WORD, lower=True):
                yield block, part["lang"].slice(block.first_row, len(block.bounds) - 1)


def _marks(block: Words) -> np.ndarray:
    """A number from 0 to 255 for each text of a block, by its words."""
    sums = np.append(np.uint64(0), np.cumsum(block.hashes()))[block.bounds]
    return (mix(sums[1:] - sums[:-1]) >> np.uint64(56)).astype(np.uint8)


class Counts(NamedTuple):
    """Distinct phrases, how often each occurs, and the least mark of a text that holds it."""

    names: np.ndarray
    n: np.ndarray
    marks: np.ndarray

    @classmethod
    def summed(cls, parts: list["Counts"]) -> "Counts":
        names, n, marks = (np.concatenate(column) for column in zip(NOTHING, *parts, strict=True))
        order = np.argsort(names)
        names = names[order]
        edges = np.flatnonzero(np.append(True, names[1:] != names[:-1])[: len(names)])
        if not len(edges):
            return NOTHING
        return cls(names[edges], np.add.reduceat(n[order], edges), np.minimum.reduceat(marks[order], edges))

    def rows(self) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(self.names), ROWS):
            columns = self.names.view(np.int64), self.n, self.marks.astype(np.int16)
            yield pa.RecordBatch.from_arrays([pa.array(c[i : i + ROWS]) for c in columns], names=["phrase", "n", "mark"])


NOTHING = Counts(np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint8))


def frequent_among(docs: DataFrame, least: int, *choice: PhraseTable | range | None) -> DataFrame:
    """``phrase``, ``n`` and ``mark`` of those that ``phrases``, given ``choice``, finds at least ``least`` times."""
    sent = docs.sparkSession.sparkContext.broadcast(choice)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, new, size = NOTHING, [], 0
        for block, langs in _blocks(batches):
            marks = np.repeat(_marks(block), block.counts())
            for own in phrases(block, _salts(langs), *sent.value):
                new.append(Counts(own.names, np.ones(len(own.names), dtype=np.int64), marks[own.first]))
                size += len(own.names)
            if size > HELD_PHRASES:
                kept, new, size = Counts.summed([kept, *new]), [], 0
            if len(kept.names) > 2 * HELD_PHRASES:
                yield from kept.rows()
                kept = NOTHING
        yield from Counts.summed([kept, *new]).rows()
        pa.default_memory_pool().release_unused()

    # Tasks have summed up their phrases already; another sum before the exchange would only take memory.
    found = docs.mapInArrow(count, "phrase long, n long, mark short").repartition("phrase")
    found = found.groupBy("phrase").agg(F.sum("n").alias("n"), F.min("mark").alias("mark"))
    found = cut_lineage(found.where(F.col("n") >= least))
    sent.destroy()
    return found


def frequent_names(docs: DataFrame, least: int) -> DataFrame:
    """``phrase``, ``n`` and ``mark`` of all phrases that occur at least ``least`` times."""
    sample, lowered = docs.sample(SAMPLE, seed=1), max(1, int(0.6 * SAMPLE * least))
    # Most longer phrases of the sample are ruled out by its words and pairs.
    short = frequent_among(sample, lowered, None, None, range(1, 3))
    longer = frequent_among(sample, lowered, PhraseTable.of(short), None, range(3, LENGTHS.stop))
    proposed = PhraseTable.of(short.union(longer))
    found = frequent_among(docs, least, proposed)
    known = proposed | PhraseTable.of(found, proposed.size)
    if np.array_equal(known.bits, proposed.bits):
        return found
    return found.union(frequent_among(docs, least, known, proposed))


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of up to ``LENGTHS[-1]`` words that occur at least ``least`` times.

    A row with a null phrase has the number of all words of its language.
    """
    found = frequent_names(docs, least)
    marked = found.select(F.col("phrase").bitwiseXOR(F.shiftleft(F.col("mark").cast("long"), 56)).alias("phrase"))
    sent = docs.sparkSession.sparkContext.broadcast((PhraseTable.of(found), PhraseTable.of(marked)))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, wanted = sent.value
        known: set[int] = set()
        for block, langs in _blocks(batches):
            its_lang, raw, marks = langs.to_pylist(), block.raw.tobytes(), _marks(block).astype(np.uint64) << np.uint64(56)
            counts = block.counts()
            rows = [(None, lang, None, int(counts[[own == lang for own in its_lang]].sum())) for lang in set(its_lang)]
            for own in phrases(block, _salts(langs), frequent):
                text_no = np.searchsorted(block.bounds, own.first, side="right") - 1
                here = np.flatnonzero(wanted.has(own.names ^ marks[text_no]))
                names, example = np.unique(own.names[here].view(np.int64), return_index=True)
                here = here[example]
                first = own.first[here]
                spans = zip(block.starts[first].tolist(), block.ends[first + own.length - 1].tolist(), strict=True)
                for name, text, (start, end) in zip(names.tolist(), text_no[here].tolist(), spans, strict=True):
                    if name not in known:
                        known.add(name)
                        rows.append((name, its_lang[text], b" ".join(raw[start:end].split()).decode(), 0))
            if len(known) > HELD_PHRASES:
                known.clear()
            kinds = (pa.int64(), pa.string(), pa.string(), pa.int64())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["name", "lang", "text", "words"])

    read = docs.mapInArrow(texts, "name long, lang string, text string, words long").groupBy("name", "lang")
    read = cut_lineage(read.agg(F.first("text").alias("phrase"), F.sum("words").alias("words")))
    sent.destroy()
    named = read.join(found, F.col("name") == found["phrase"]).select("lang", read["phrase"], "n")
    return cut_lineage(named.union(read.where("name IS NULL").select("lang", "phrase", "words")))


def _slices(words: Column, sizes: Column) -> Column:
    """All runs of consecutive words of the given sizes, joined by a space."""
    runs = F.transform(
        sizes,
        lambda size: F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda at: F.concat_ws(" ", F.slice(words, at, size))),
    )
    return F.flatten(runs)


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80, scale: int = 2_000_000) -> DataFrame:
    """The ``top`` phrases of two to ``LENGTHS[-1]`` words of each language, best first.

    ``docs`` has ``text`` and ``lang``; a null language is ``und``, a null text has no words. A-Z count as
    a-z. Phrases end at punctuation and line ends. A phrase that occurs ``a`` times, at least
    ``least``, can be cut into a first part that occurs ``l`` times and a rest that occurs ``r`` times.
    Its score is ``scale * a / (l + r)``, rounded down, for the cut where that is lowest (of equal ones
    the first). A phrase goes if a longer one that contains it occurs ``covered`` percent as often.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    """
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    found = frequent_phrases(docs, least)
    counts = found.where("phrase IS NOT NULL")
    words = F.split("phrase", " ")
    phrases = counts.where(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    sides = cuts.select(
        "lang", "phrase", "a", "k",
        F.explode(F.array(
            F.struct(F.lit("l").alias("side"), F.expr("concat_ws(' ', slice(words, 1, k))").alias("part")),
            F.struct(F.lit("r").alias("side"), F.expr("concat_ws(' ', slice(words, k + 1, size(words)))").alias("part")),
        )).alias("of"),
    ).select("lang", "phrase", "a", "k", "of.*")
    parts = counts.select("lang", F.col("phrase").alias("part"), "n")
    cuts = sides.join(parts, ["lang", "part"]).groupBy("lang", "phrase", "a", "k").agg(
        F.max(F.expr("if(side = 'l', n, 0)")).alias("l"), F.max(F.expr("if(side = 'r', n, 0)")).alias("r")
    )
    # Whole-number division of decimals is exact where products pass 64 bits.
    score = F.expr(f"(cast(a AS decimal(19, 0)) * {scale}) div (cast(l AS decimal(19, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    longer = phrases.where(F.size("words") > 2).select(
        "lang", F.explode(_slices(F.col("words"), F.expr("sequence(2, size(words) - 1)"))).alias("phrase"), F.col("a").alias("f")
    )
    longer = longer.groupBy("lang", "phrase").agg(F.max("f").alias("f"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(f"f IS NULL OR 100 * cast(f AS decimal(19, 0)) < {covered} * cast(a AS decimal(19, 0))")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = found.where("phrase IS NULL").select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )

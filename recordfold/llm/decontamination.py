"""Find and remove benchmark text in training documents.

Benchmark items are cut into windows of consecutive normalised words. Their
hashes go to every task as a sorted table; each task scans its documents' word
windows against it and verifies every hit word by word. A benchmark with more
windows than ``TABLE_WINDOWS`` is scanned for in several tables, one after the
other within the same task, so that what is broadcast at once stays bounded.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from recordfold.llm.words import LETTERS_AND_DIGITS, Words, range_hashes, raw_texts, word_blocks

TABLE_WINDOWS = 200_000

RESULT = "n_words long, n_hit long, spans array<struct<first:long,last:long>>, items array<string>"


class WindowTable(NamedTuple):
    """Distinct benchmark windows of one length, sorted by hash.

    ``words`` has the word hashes of each window, ``items[owners[i]:owners[i + 1]]`` the
    items with window ``i``, and ``seen`` a quick test on a hash's low bits.
    """

    length: int
    hashes: np.ndarray
    words: np.ndarray
    owners: np.ndarray
    items: np.ndarray
    seen: np.ndarray

    def find(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of ``starts`` at which a window of the table begins, and which window."""
        hashes = range_hashes(words, starts, starts + self.length)
        likely = np.flatnonzero(self.seen[hashes & np.uint64(len(self.seen) - 1)])
        found = np.searchsorted(self.hashes, hashes[likely])
        found[found == len(self.hashes)] = 0
        same = self.hashes[found] == hashes[likely]
        places, found = starts[likely[same]], found[same]
        for i in range(self.length):
            same = words[places + i] == self.words[found, i]
            places, found = places[same], found[same]
        return places, found


def _windows(length: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, cut = [], []
            for block in word_blocks(batch["text"], LETTERS_AND_DIGITS, lower=True):
                hashes = block.hashes()
                for i, (first, last) in enumerate(zip(block.bounds[:-1], block.bounds[1:], strict=True)):
                    own = min(length, last - first)
                    if own:
                        places = range(first, last - own + 1)
                        cut += [hashes[p : p + own].tobytes() for p in places]
                        items += [batch["item_id"][block.first_row + i].as_py()] * len(places)
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.string()), pa.array(cut, pa.binary())], names=["item_id", "window"]
            )

    return windows


def _table(rows: pd.DataFrame) -> list[WindowTable]:
    """The window tables, by length, of rows with a window and its items."""
    tables = []
    for size, part in rows.groupby(rows["window"].str.len()):
        words = np.frombuffer(b"".join(part["window"]), dtype=np.uint64).reshape(len(part), size // 8)
        starts = np.arange(len(part)) * words.shape[1]
        hashes = range_hashes(words.ravel(), starts, starts + words.shape[1])
        order = np.argsort(hashes)
        items = [sorted(part["items"].iloc[i]) for i in order]
        seen = np.zeros(1 << 22, dtype=bool)
        seen[hashes & np.uint64(len(seen) - 1)] = True
        owners = np.append(0, np.cumsum([len(x) for x in items]))
        tables.append(
            WindowTable(words.shape[1], hashes[order], words[order], owners, np.concatenate(items).astype(object), seen)
        )
    return tables


def benchmark_tables(benchmark: DataFrame, length: int = 10) -> Iterator[list[WindowTable]]:
    """The distinct word windows of a benchmark in tables of about ``TABLE_WINDOWS``.

    ``benchmark`` has ``item_id`` and ``text``. An item of fewer than ``length`` words is one
    window; an item without words, or without an id, has none.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id IS NOT NULL")
    windows = items.mapInArrow(_windows(length), "item_id string, window binary")
    windows = windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))
    parts = -(-windows.count() // TABLE_WINDOWS)
    for part in range(parts):
        yield _table(windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part).toPandas())


def _scan(block: Words, tables: list[WindowTable], covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark the words inside benchmark windows; return pairs of text number and item."""
    hashes = block.hashes()
    texts, items = [], []
    for table in tables:
        places, found = table.find(hashes, block.window_starts(table.length))
        for i in range(table.length):
            covered[places + i] = True
        counts = table.owners[found + 1] - table.owners[found]
        shift = np.repeat(table.owners[found] - np.append(0, np.cumsum(counts))[:-1], counts)
        items.append(table.items[shift + np.arange(len(shift))])
        texts.append(np.repeat(np.searchsorted(block.bounds, places, side="right") - 1, counts))
    return np.concatenate(texts), np.concatenate(items)


def benchmark_hits(text: Column, benchmark: DataFrame, length: int = 10) -> Column:
    """A struct column that tells where a text holds windows of the benchmark.

    Fields: ``n_words``; ``n_hit``, the words inside any occurrence of a window; ``spans``, the
    byte ranges of runs of such words; ``items``, the sorted ids of the items whose windows
    occur. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower
    case. A null text has no words.
    """
    session = benchmark.sparkSession
    sent = [session.sparkContext.broadcast(tables) for tables in benchmark_tables(benchmark, length)]

    @F.arrow_udf(RESULT)
    def hits(column: pa.Array) -> pa.Array:
        rows, offsets = [], raw_texts(column)[1]
        for block in word_blocks(column, LETTERS_AND_DIGITS, lower=True):
            covered = np.zeros(len(block.starts), dtype=bool)
            items = [set() for _ in block.counts()]
            for part in sent:
                for text_no, item in zip(*_scan(block, part.value, covered), strict=True):
                    items[text_no].add(item)
            for i, n in enumerate(block.counts()):
                first = block.bounds[i]
                hit = np.flatnonzero(np.diff(covered[first : first + n], prepend=False, append=False))
                base = offsets[block.first_row + i] - offsets[block.first_row]
                spans = [
                    {"first": block.starts[first + a] - base, "last": block.ends[first + b - 1] - base}
                    for a, b in hit.reshape(-1, 2)
                ]
                n_hit = int((hit[1::2] - hit[::2]).sum())
                rows.append({"n_words": n, "n_hit": n_hit, "spans": spans, "items": sorted(items[i])})
        kind = pa.struct(
            [
                ("n_words", pa.int64()),
                ("n_hit", pa.int64()),
                ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                ("items", pa.list_(pa.string())),
            ]
        )
        return pa.array(rows, kind)

    return hits(text)


@F.arrow_udf(StringType())
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the given ascending byte ranges; null stays null."""
    out = []
    for text, cuts in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        if text is not None and cuts:
            raw, at, kept = text.encode(), 0, []
            for cut in cuts:
                kept.append(raw[at : cut["first"]])
                at = cut["last"]
            text = b"".join([*kept, raw[at:]]).decode()
        out.append(text)
    return pa.array(out, pa.string())


def decontaminate(docs: DataFrame, benchmark: DataFrame, length: int = 10, spans_only: bool = False) -> DataFrame:
    """Documents without benchmark text, in their own columns.

    A document with a benchmark window goes; with ``spans_only`` it stays and loses only the
    words inside such windows. Without benchmark items nothing is removed.
    """
    found = docs.select(F.struct("*").alias("row"), benchmark_hits(docs["text"], benchmark, length).alias("hits"))
    if not spans_only:
        return found.where("hits.n_hit = 0").select("row.*")
    text = without_spans(F.col("row.text"), F.col("hits.spans"))
    return found.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])

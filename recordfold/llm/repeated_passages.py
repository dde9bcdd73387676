"""Remove word windows that occur more than once in a corpus, by super-k-mers.

A window is a fixed number of consecutive words, here in the role of a k-mer.
Its minimiser is the smallest hash among the short word groups inside it, so
equal windows have equal minimisers. Consecutive windows mostly share one; they
travel together, as one string of word codes, to the minimiser's bucket, where
sorting finds the windows that occur again.

Each task first sorts the windows of its own batch. Those that repeat within
the batch are settled there and only one copy travels on, so a passage with a
third of the corpus behind it reaches its bucket once per batch, not once per
document. Windows that reach over the edges of such a passage all differ but
share its minimiser. Minimisers with that many windows are found beforehand, and
their windows are dealt out one by one, as fingerprints.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordfold.llm.words import NOT_SPACE, mix, powers, raw_texts, word_blocks

MINIMISER = 4
BUCKET_BYTES = 8 << 20
BATCH_BYTES = 16 << 20
HOT_WINDOWS = 1 << 17

_CODEC = "zstd"
_BASE = 0x9E3779B97F4A7C15 | 1
# 32-bit codes in the fingerprint of a window.
_PRINT = 4
_SEND = "bucket long, heads binary, codes binary, n_codes long"
_RUNS = "its_id long, its_key long, first long, windows long"


def rolling(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` values from each place on."""
    count = max(0, len(values) - length + 1)
    out = np.zeros(count, dtype=np.uint64)
    if length <= 8:
        for i, power in enumerate(powers(_BASE, length)):
            out += values[i : i + count] * power
        return mix(out)
    # Halves are hashed once and joined: log2(length) passes instead of length.
    half = length // 2
    part = rolling(values, half)
    last = length - half
    tail = part if last == half else rolling(values, last)
    return mix(part[:count] * np.uint64(_BASE) + tail[half : half + count])


def sliding_least(values: np.ndarray, length: int) -> np.ndarray:
    """The least of the ``length`` values from each place on."""
    done = 1
    while done < length:
        step = min(done, length - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def repeats(codes: np.ndarray, starts: np.ndarray, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows are equal to another one, and which are the first of their kind."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    pairs = np.flatnonzero(same)
    for first in range(0, len(pairs), 1 << 16):
        part = pairs[first : first + (1 << 16)]
        ahead, behind = starts[order[part]], starts[order[part + 1]]
        for i in range(length):
            same[part] &= codes[ahead + i] == codes[behind + i]
    repeated = np.zeros(len(starts), dtype=bool)
    repeated[order[1:][same]] = True
    leading = ~repeated
    repeated[order[:-1][same]] = True
    return repeated, leading


def _runs(mask: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the runs of true places in which no key changes."""
    if not len(mask):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    change = np.ones(len(mask) + 1, dtype=bool)
    change[1:-1] = mask[1:] != mask[:-1]
    for key in keys:
        change[1:-1] |= key[1:] != key[:-1]
    edges = np.flatnonzero(change)
    begin, end = edges[:-1], edges[1:]
    return begin[mask[begin]], end[mask[begin]]


def _smaller(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BATCH_BYTES`` of text, each of one row at least."""
    for batch in batches:
        offsets, first = raw_texts(batch["text"])[1], 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + BATCH_BYTES, side="right")) - 1
            last = max(first + 1, last)
            yield batch.slice(first, last - first)
            first = last


def _batch_codes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """A 32-bit code per word of a batch, and where each row's words begin."""
    codes, bounds = [], [np.zeros(1, dtype=np.int64)]
    for block in word_blocks(batch["text"], NOT_SPACE):
        codes.append((block.hashes() >> np.uint64(32)).astype(np.uint32))
        bounds.append(block.bounds[1:] + bounds[-1][-1])
    return np.concatenate([np.zeros(0, dtype=np.uint32), *codes]), np.concatenate(bounds)


def _windows(codes: np.ndarray, row: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows within one row start, and the minimiser of each."""
    starts = np.flatnonzero(row[length - 1 :] == row[: len(row) - length + 1])
    return starts, sliding_least(rolling(codes, MINIMISER), length - MINIMISER + 1)[starts]


def _frequent(length: int, size: int):
    """Count the windows of each minimiser that has more than its share of a batch.

    Over all batches, fewer than half of ``HOT_WINDOWS`` windows of a minimiser go uncounted.
    """
    rate = HOT_WINDOWS / 2 / max(1, size)

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _smaller(batches):
            codes, bounds = _batch_codes(batch)
            if len(codes) < length:
                continue
            row = np.repeat(np.arange(batch.num_rows, dtype=np.int32), np.diff(bounds))
            names, counts = np.unique(_windows(codes.astype(np.uint64), row, length)[1], return_counts=True)
            offsets = raw_texts(batch["text"])[1]
            many = counts >= rate * float(offsets[batch.num_rows] - offsets[0])
            columns = [pa.array(names[many].view(np.int64)), pa.array(counts[many].astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["minimiser", "windows"])

    return frequent


def hot_minimisers(docs: DataFrame, length: int, size: int) -> np.ndarray:
    """All minimisers of at least ``HOT_WINDOWS`` windows, and some of at least half as many."""
    counts = docs.select("text").mapInArrow(_frequent(length, size), "minimiser long, windows long")
    hot = counts.groupBy("minimiser").agg(F.sum("windows").alias("windows")).where(F.col("windows") >= HOT_WINDOWS / 2)
    return np.array([row["minimiser"] for row in hot.select("minimiser").collect()], dtype=np.int64).view(np.uint64)


def _send(length: int, buckets: int, hot: np.ndarray):
    """Send a batch's super-k-mers to their buckets, and windows with hot minimisers to buckets of their own.

    The runs that are settled within the batch go along with one bucket, without codes.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _smaller(batches):
            codes, bounds = _batch_codes(batch)
            ids = batch["doc_id"].fill_null(-1).to_numpy(zero_copy_only=False)
            keys = batch["text_key"].to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(bounds))
            if len(codes) < length:
                continue
            wide = codes.astype(np.uint64)
            starts, least = _windows(wide, row, length)
            whole = rolling(wide, length)[starts]
            repeated, leading = repeats(codes, starts, whole, length)
            row = row[starts]
            out = []

            def add(bucket: int, begin: np.ndarray, end: np.ndarray, packed: np.ndarray | None) -> None:
                at = starts[begin]
                heads = np.stack([ids[row[begin]], keys[row[begin]], at - bounds[row[begin]], end - begin])
                text = pa.compress(packed.tobytes(), _CODEC, asbytes=True) if packed is not None else None
                out.append((bucket, heads.astype(np.int64).tobytes(), text, 0 if packed is None else len(packed)))

            begin, end = _runs(repeated, row)
            if len(begin):
                add(int(least[0] % np.uint64(buckets)), begin, end, None)
            single = leading & np.isin(least, hot)
            begin, end = _runs(leading & ~single, row, least)
            bucket = (least[begin] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            begin, end, bucket = begin[order], end[order], bucket[order]
            edges = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                sizes = end[a:b] - begin[a:b] + length - 1
                shift = np.repeat(starts[begin[a:b]] - np.append(0, np.cumsum(sizes)[:-1]), sizes)
                add(int(bucket[a]), begin[a:b], end[a:b], codes[shift + np.arange(len(shift))])
            if single.any():
                begin = np.flatnonzero(single)
                prints = np.stack([whole[begin], rolling(mix(wide), length)[starts[begin]]], axis=1)
                bucket = (prints[:, 0] % np.uint64(buckets)).astype(np.int64) + buckets
                order = np.argsort(bucket, kind="stable")
                begin, prints, bucket = begin[order], prints[order], bucket[order]
                edges = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    add(int(bucket[a]), begin[a:b], begin[a:b] + 1, prints[a:b].view(np.uint32).ravel())
            columns = list(zip(*out, strict=True)) or [(), (), (), ()]
            kinds = (pa.int64(), pa.binary(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["bucket", "heads", "codes", "n_codes"],
            )

    return send


def _run_rows(heads: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(("its_id", "its_key", "first", "windows"), heads, strict=True)))


def _count(words: int, buckets: int):
    """Find the windows of a bucket that occur in it more than once."""

    def count(bucket: pd.DataFrame) -> pd.DataFrame:
        length = words if bucket["bucket"].iloc[0] < buckets else _PRINT
        settled = bucket[bucket["n_codes"] == 0]["heads"]
        bucket = bucket[bucket["n_codes"] > 0]
        out = [_run_rows(np.frombuffer(h, dtype=np.int64).reshape(4, -1)) for h in settled]
        if not len(bucket):
            return pd.concat(out)
        heads = np.concatenate([np.frombuffer(h, dtype=np.int64).reshape(4, -1) for h in bucket["heads"]], axis=1)
        packed = [
            np.frombuffer(pa.decompress(c, n * 4, _CODEC), dtype=np.uint32)
            for c, n in zip(bucket["codes"], bucket["n_codes"], strict=True)
        ]
        codes, windows = np.concatenate(packed), heads[3]
        begin = np.append(0, np.cumsum(windows + length - 1)[:-1])
        owner = np.repeat(np.arange(len(windows)), windows)
        place = np.arange(len(owner)) - np.repeat(np.append(0, np.cumsum(windows)[:-1]), windows)
        starts = begin[owner] + place
        repeated, _ = repeats(codes, starts, rolling(codes.astype(np.uint64), length)[starts], length)
        first, last = _runs(repeated, owner)
        found = heads[:, owner[first]]
        out.append(_run_rows(np.stack([found[0], found[1], found[2] + place[first], last - first])))
        return pd.concat(out)

    return count


def dealt_windows(docs: DataFrame, length: int) -> tuple[DataFrame, int]:
    """The corpus' windows by bucket, and the number from which on buckets hold fingerprints."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    return docs.mapInArrow(_send(length, buckets, hot_minimisers(docs, length, size)), _SEND), buckets


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """Runs of windows of ``length`` words that occur elsewhere too.

    ``docs`` has ``doc_id``, ``text`` and ``text_key``. A run is ``its_id``, ``its_key``, the
    word ``first`` that its first window begins with, and the number of ``windows``.
    """
    sent, buckets = dealt_windows(docs, length)
    return sent.groupBy("bucket").applyInPandas(_count(length, buckets), _RUNS)


KEPT = "n_words long, n_removed long, kept string"


def _keep(length: int, digest: bool):
    """Texts without the words of repeated windows, or the SHA-256 of each."""

    @F.arrow_udf(KEPT)
    def keep(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = []
        for text, removed in zip(texts.to_pylist(), runs.to_pylist(), strict=True):
            words = left = (text or "").encode().split()
            if removed:
                kept = np.ones(len(words), dtype=bool)
                for run in removed:
                    kept[run["first"] : run["first"] + run["windows"] + length - 1] = False
                left = list(compress(words, kept.tolist()))
            text = b" ".join(left)
            rows.append((len(words), len(words) - len(left), sha256(text).hexdigest() if digest else text.decode()))
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        kinds = (pa.int64(), pa.int64(), pa.string())
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        return pa.StructArray.from_arrays(arrays, names=["n_words", "n_removed", "kept"])

    return keep


def remove_repeated_passages(docs: DataFrame, length: int = 35, digest: bool = False) -> DataFrame:
    """Remove every word that lies in a window of ``length`` words which occurs more than once.

    ``docs`` has an integer ``doc_id`` and ``text``. Words lie between ASCII white space and are
    compared unchanged; both copies of a window go, also within one document. Windows are judged
    on the input, not on what is left. Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``: the words left, joined by one space, or their SHA-256 with ``digest``. Null and
    empty texts have no words; texts shorter than a window lose nothing.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    runs = repeated_windows(docs, length).groupBy("its_id", "its_key").agg(
        F.collect_list(F.struct("first", "windows")).alias("runs")
    )
    own = F.expr("coalesce(doc_id, -1) = its_id AND text_key = its_key")
    out = docs.join(runs, own, "left").select("doc_id", _keep(length, digest)("text", "runs").alias("out"))
    return out.select("doc_id", "out.*")

"""Near-duplicate documents by a multi-index Hamming join on MinHash signatures.

1. Each document's set of word shingles gets a signature of ``CHUNKS * CHUNK``
   MinHash values. Two signatures' distance is the number of places in which
   they differ.
2. Signatures are split into ``CHUNKS`` chunks. If two of them differ in fewer
   than ``2 * CHUNKS`` places, some chunk differs in at most one (pigeonhole).
   Each chunk is indexed once for every place in which it may err, with that
   place left out, so such pairs always share a key.
3. Documents that share keys, directly or through others, form a candidate
   cluster. Each distinct set travels once to its cluster, where links are
   confirmed on full sets. A large cluster is compared in pairs of blocks, so
   that no task holds more than ``BLOCK_SHINGLES`` per block.

Equal sets are one node throughout, and no step writes all pairs of a group.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordfold.llm.graph import connected_components
from recordfold.llm.words import NOT_SPACE, mix, range_hashes, word_blocks
from recordfold.session import cut_lineage

CHUNKS = 10
CHUNK = 5
BLOCK_SHINGLES = 4_000_000

_SEEDS = mix(np.arange(1, 2 * CHUNKS * CHUNK + 1, dtype=np.uint64))
_FLIPS, _FACTORS = _SEEDS[::2], _SEEDS[1::2] | np.uint64(1)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct hashes of ``words`` consecutive words.

    Words lie between ASCII white space, with A-Z in lower case. A text of
    fewer words has its whole sequence as the only element; one without words
    has none.
    """
    for block in word_blocks(column, NOT_SPACE, lower=True):
        hashes = block.hashes()
        starts = block.window_starts(words)
        shingles = range_hashes(hashes, starts, starts + words)
        places = np.searchsorted(starts, block.bounds)
        for i, n in enumerate(block.counts()):
            if 0 < n < words:
                whole = block.bounds[i : i + 2]
                yield range_hashes(hashes[whole[0] : whole[1]], np.array([0]), np.array([n]))
            else:
                ordered = np.sort(shingles[places[i] : places[i + 1]])
                yield ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash values of a set that isn't empty."""
    least = np.full(len(_FLIPS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for first in range(0, len(shingles), 2048):
        part = (shingles[first : first + 2048] ^ _FLIPS[:, None]) * _FACTORS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature a key per chunk and left-out place."""
    count = len(signatures)
    places = np.arange(CHUNKS * CHUNK, dtype=np.uint64)
    values = mix(signatures ^ mix(places + np.uint64(1000))).reshape(count, CHUNKS, CHUNK)
    rest = values.sum(axis=2, keepdims=True, dtype=np.uint64) - values
    return mix(rest + places.reshape(CHUNKS, CHUNK)).reshape(count, -1)


def _set_id(shingles: np.ndarray) -> bytes:
    """128 bits that name a sorted set."""
    sums = [mix(shingles ^ np.uint64(salt)).sum(dtype=np.uint64) for salt in (0x5BD1E995, 0xC2B2AE35)]
    return np.array([*sums], dtype=">u8").tobytes()


def _describe(words: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, signatures = [], [], []
            for shingles in shingle_sets(batch["text"], words):
                sizes.append(len(shingles))
                names.append(_set_id(shingles) if len(shingles) else None)
                signatures.append(signature(shingles) if len(shingles) else _FLIPS)
            keys = index_keys(np.array(signatures).reshape(-1, CHUNKS * CHUNK)).view(np.int64)
            offsets = np.arange(len(sizes) + 1, dtype=np.int32) * keys.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["text_key"],
                    pa.array(sizes, pa.int64()),
                    pa.array(names, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel())),
                ],
                names=["doc_id", "text_key", "n_shingles", "set_id", "keys"],
            )

    return describe


def _full_sets(words: int):
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch["text"], words)]
            kept = [batch[name] for name in ("set_id", "cluster", "blocks")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sets, pa.binary())], names=["set_id", "cluster", "blocks", "shingles"]
            )

    return full_sets


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set that it is linked with, directly or through others.

    Two sets are linked if 100 * intersection >= percent * union. Each set is
    compared once with those not reached so far, through an index of elements.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(count), sizes)
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(element, kind="stable")
    posted = owner[order]
    begin = np.append(0, np.cumsum(np.bincount(element)))
    own = np.append(0, np.cumsum(sizes))
    group = np.full(count, -1)
    for first in range(count):
        if group[first] >= 0:
            continue
        group[first] = first
        reached = [first]
        while reached:
            at = reached.pop()
            mine = element[own[at] : own[at + 1]]
            lengths = begin[mine + 1] - begin[mine]
            shift = np.repeat(begin[mine] - np.append(0, np.cumsum(lengths)[:-1]), lengths)
            common = np.bincount(posted[shift + np.arange(len(shift))], minlength=count)
            linked = 100 * common >= percent * (sizes[at] + sizes - common)
            new = np.flatnonzero(linked & (group < 0))
            group[new] = first
            reached.extend(new)
    return group


def _confirm(percent: int):
    def confirm(cluster: pd.DataFrame) -> pd.DataFrame:
        cluster = cluster.drop_duplicates("set_id").sort_values("set_id")
        names = cluster["set_id"].to_numpy()
        groups = linked_groups([np.frombuffer(s, dtype=np.uint64) for s in cluster["shingles"]], percent)
        linked = groups != np.arange(len(groups))
        return pd.DataFrame({"u": names[linked], "v": names[groups[linked]]})

    return confirm


def _candidate_clusters(sets: DataFrame) -> DataFrame:
    """``node`` and ``cluster`` of all sets that share an index key with another."""
    keys = sets.select("node", F.explode("keys").alias("key"))
    heads = keys.groupBy("key").agg(F.min("node").alias("head"), F.max("node").alias("last"))
    heads = heads.where("head < last").select("key", "head")
    edges = keys.join(heads, "key").select(F.col("node").alias("u"), F.col("head").alias("v"))
    return connected_components(edges).withColumnRenamed("component", "cluster")


def _grouped(docs: DataFrame, percent: int, words: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles`` and ``first``: the first document of the row's group."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, text_key long, n_shingles long, set_id binary, keys array<long>"
    described = cut_lineage(docs.mapInArrow(_describe(words), columns))
    # Documents without an id come last.
    place = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key")
    sets = described.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(place).alias("example"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")
    )
    sets = sets.withColumn("node", F.xxhash64("set_id"))
    clusters = _candidate_clusters(sets)
    members = cut_lineage(sets.select("set_id", "example", "n_shingles", "node").join(clusters, "node"))
    linked = connected_components(_confirmed_links(docs, members, percent, words))
    linked = members.select("set_id", "example").join(linked.withColumnRenamed("node", "set_id"), "set_id")
    first = linked.groupBy("component").agg(F.min("example").alias("linked"))
    linked = linked.join(first, "component").select("set_id", "linked")
    first = sets.select("set_id", "example").join(linked, "set_id", "left")
    first = first.select("set_id", F.coalesce("linked", "example").alias("first"))
    out = described.select("doc_id", "text_key", "n_shingles", "set_id", place.alias("own")).join(first, "set_id", "left")
    return out.select("doc_id", "text_key", "n_shingles", F.coalesce("first", "own").alias("first"))


def _confirmed_links(docs: DataFrame, members: DataFrame, percent: int, words: int) -> DataFrame:
    """Links between the sets of each candidate cluster that lead to all that are linked there."""
    blocks = members.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    wanted = members.join(blocks, "cluster").select(
        "set_id", "cluster", "blocks", F.col("example.doc_id").alias("its_id"), F.col("example.text_key").alias("its_key")
    )
    texts = wanted.join(docs, F.expr("text_key = its_key AND doc_id <=> its_id"))
    full = texts.select("set_id", "cluster", "blocks", "text").mapInArrow(
        _full_sets(words), "set_id binary, cluster long, blocks int, shingles binary"
    )
    # A set of block b meets those of all blocks: it goes to each pair of blocks that b is part of.
    full = full.withColumn("b", F.expr("cast(pmod(xxhash64(set_id), blocks) as int)"))
    full = full.withColumn("c", F.explode(F.expr("sequence(0, blocks - 1)")))
    full = full.select("cluster", F.least("b", "c").alias("low"), F.greatest("b", "c").alias("high"), "set_id", "shingles")
    return full.groupBy("cluster", "low", "high").applyInPandas(_confirm(percent), "u binary, v binary")


def near_duplicates(docs: DataFrame, percent: int = 85, words: int = 5) -> DataFrame:
    """Group documents whose word shingles overlap by at least ``percent`` of their union.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns a row per
    document: ``doc_id``, ``n_shingles`` (distinct shingles), ``component_id`` (the smallest
    doc_id that links lead to, the document's own included) and ``kept`` (``doc_id =
    component_id``). Null and blank texts have no shingles and are linked with nothing.
    Rows that repeat a doc_id are documents of their own, all kept if that id is the
    smallest. A document without an id has a null component unless it is linked with one
    that has an id; it is kept only in the first case.

    All pairs whose signatures differ in fewer than ``2 * CHUNKS`` places are compared, and
    most of those beyond: a pair at 85 percent is missed about once in 10**8.
    """
    component = F.col("first.doc_id")
    return _grouped(docs, percent, words).select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 85, words: int = 5) -> DataFrame:
    """One document of each group of near duplicates, in its own columns: that with the smallest id.

    Documents without words are linked with nothing and stay. Rows that repeat both doc_id and
    text are one document.
    """
    groups = _grouped(docs, percent, words)
    own = F.expr("first.doc_id <=> doc_id AND first.text_key = text_key")
    firsts = groups.where(own).select(F.col("doc_id").alias("its_id"), F.col("text_key").alias("its_key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    rows = rows.join(firsts, F.expr("text_key = its_key AND doc_id <=> its_id"), "left_semi")
    return rows.dropDuplicates(["doc_id", "text_key"]).select("row.*")

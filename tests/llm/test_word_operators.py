"""Operators on words and lines against plain-Python statements of their rules."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from recordfold.llm import repeated_passages
from recordfold.llm.decontamination import benchmark_hits, decontaminate
from recordfold.llm.line_runs import remove_repeated_lines
from recordfold.llm.near_duplicates import drop_near_duplicates, linked_groups, near_duplicates
from recordfold.llm.quality import keep_good_documents, rate_quality
from recordfold.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, source string, row string, text_key int, its_id int, lines string, hits int"


def words(prefix, first, last):
    """Made-up running text of different words."""
    return " ".join(f"{prefix}{i}" for i in range(first, last))


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    words("a", 0, 120),
    words("a", 0, 120),
    words("a", 0, 60) + " Changed " + words("a", 61, 120),
    words("b", 0, 50) + "\n" + words("a", 20, 70) + "\n" + words("c", 0, 30),
    "x y " * 60,
    words("é", 0, 34),
    words("é", 0, 35) + " " + words("é", 0, 35),
    words("long", 0, 30000),
    words("a", 0, 120).upper(),
    "Menu | Home\n\n  \nMenu | Home\nlast # line",
    words("d", 0, 40) + "\n" + words("e", 0, 40) + "\nend one",
    words("f", 0, 40) + "\n" + words("d", 0, 40) + "\n\n" + words("e", 0, 40) + "\nend two",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"host{i % 2}") for i, text in enumerate(TEXTS)] + [(None, TEXTS[4], None), (3, "one", "host1")]
    return spark.createDataFrame([(*row, "r", 1, 2, "l", 3) for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_row(frame, *columns):
    return sorted((tuple(row[c] for c in columns) for row in frame.collect()), key=repr)


@pytest.mark.parametrize("hot", [1 << 17, 4])
def test_passages_that_occur_again_lose_all_their_words(docs, monkeypatch, hot):
    monkeypatch.setattr(repeated_passages, "HOT_WINDOWS", hot)
    rows = [(r["doc_id"], WORD.findall(r["text"] or "")) for r in docs.collect()]
    counts = Counter(tuple(w[i : i + 35]) for _, w in rows for i in range(len(w) - 34))
    expected = []
    for doc_id, own in rows:
        kept = [True] * len(own)
        for i in range(len(own) - 34):
            if counts[tuple(own[i : i + 35])] > 1:
                kept[i : i + 35] = [False] * 35
        left = " ".join(w for w, k in zip(own, kept, strict=True) if k)
        expected.append((doc_id, len(own), len(own) - sum(kept), sha256(left.encode()).hexdigest()))
    found = remove_repeated_passages(docs, 35, digest=True)
    assert by_row(found, "doc_id", "n_words", "n_removed", "kept") == sorted(expected, key=repr)


def test_windows_over_the_edges_of_a_common_passage_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "HOT_WINDOWS", 500)
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 20_000)
    rows = [(i, f"{words(f'x{i}_', 0, 34)} {words('shared', 0, 5)} {words(f'y{i}_', 0, 34)}", i) for i in range(400)]
    sent, _ = repeated_passages.dealt_windows(spark.createDataFrame(rows, "doc_id long, text string, text_key long"), 35)
    sizes = [row["codes"] for row in sent.groupBy("bucket").agg(F.sum("n_codes").alias("codes")).collect()]
    assert max(sizes) < sum(sizes) / 8


def test_benchmark_windows_are_found_word_by_word(spark, docs):
    items = [(1, words("A", 30, 45)), (2, "changed"), (3, None), (4, ""), (None, "one"), (5, "last line"), (6, "last-line")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        own = PLAIN_WORD.findall(lower(text)) if item else []
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(str(item))
    expected = []
    for row in docs.collect():
        own, found = PLAIN_WORD.findall(lower(row["text"])), set()
        hit = [False] * len(own)
        for length in {len(w) for w in windows}:
            for i in range(len(own) - length + 1):
                if items := windows.get(tuple(own[i : i + length])):
                    found |= items
                    hit[i : i + length] = [True] * length
        expected.append((row["doc_id"], len(own), sum(hit), sorted(found)))
    hits = docs.select("doc_id", benchmark_hits(F.col("text"), benchmark).alias("found")).select("doc_id", "found.*")
    assert by_row(hits, "doc_id", "n_words", "n_hit", "items") == sorted(expected, key=repr)
    clean = decontaminate(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == sum(1 for row in expected if not row[2])
    cut = decontaminate(docs, benchmark, spans_only=True).where("doc_id = 13").first()["text"]
    assert cut == "Menu | Home\n\n  \nMenu | Home\n"
    assert decontaminate(docs, benchmark.limit(0)).count() == docs.count()


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_later_copies_of_line_runs_go_wherever_the_sort_is_cut(spark, coalesce):
    draw = random.Random(5)
    long = "long " * 50
    texts = ["\n".join(draw.choices(["a", " b ", "c", "d", "", long], k=draw.randrange(12))) for _ in range(60)]
    texts += ["a\nb\nc"] * 40
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        own = text.split("\n")
        filled = [i for i, line in enumerate(own) if line.strip()]
        runs = [(i, j) for i, j in zip(filled, filled[1:])] + [(i, i) for i in filled if len(own[i].strip()) >= 200]
        gone = set()
        for first, last in runs:
            run = (own[first].strip(), own[last].strip() if first < last else None)
            if run in seen:
                gone |= set(range(first, last + 1))
            seen.add(run)
        expected.append((doc_id, "\n".join(line for i, line in enumerate(own) if i not in gone)))
    # The last row is there twice, which doesn't make it a copy of itself.
    texts.append("x\ny")
    expected += [(100, "x\ny")] * 2
    docs = spark.createDataFrame([*enumerate(texts), (100, "x\ny")], "doc_id long, text string")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, coalesce)
    try:
        assert by_row(remove_repeated_lines(docs), "doc_id", "text") == sorted(expected, key=repr)
    finally:
        spark.conf.set(setting, before)


def shingles(text):
    own = WORD.findall(lower(text))
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def test_near_duplicates_are_the_components_of_all_links(spark, docs):
    base = [f"w{i}" for i in range(100)]
    chain = [" ".join([*base[: 3 * i], *(f"n{i}" for i in range(3 * i)), *base[6 * i :]]) for i in range(6)]
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()] + [(100 + i, text) for i, text in enumerate(chain)]
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group, strict=True):
        if doc_id is not None:
            least[g] = min(least.get(g, doc_id), doc_id)
    expected = [(d, len(s), least[g], d == least[g]) for (d, _), s, g in zip(rows, sets, group, strict=True)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates(frame)
    assert by_row(found, "doc_id", "n_shingles", "component_id", "kept") == sorted(expected, key=repr)
    left = drop_near_duplicates(frame)
    assert left.count() == len({(d, t) for d, t in rows if (d, t) and d is not None and (d, True) in {(e[0], e[3]) for e in expected}})


def test_linked_groups_follow_chains():
    import numpy as np

    sets = [np.arange(i, i + 50, dtype=np.uint64) for i in (0, 90, 8, 4, 94)]
    assert linked_groups(sets, 85).tolist() == [0, 1, 0, 0, 1]


def test_later_copies_of_line_runs_go(docs):
    texts = {r["doc_id"]: r["text"] for r in remove_repeated_lines(docs).where("doc_id IS NOT NULL").collect()}
    assert texts[14] == TEXTS[14]
    # Two lines in a row came before, with a blank line that doesn't matter.
    assert texts[15] == words("f", 0, 40) + "\nend two"
    assert texts[0] is None and texts[1] == "" and texts[13] == TEXTS[13]
    assert texts[5] == ""


def repeated(own):
    counts = Counter(tuple(own[i : i + 8]) for i in range(len(own) - 7))
    hit = [False] * len(own)
    for i in range(len(own) - 7):
        if counts[tuple(own[i : i + 8])] > 1:
            hit[i : i + 8] = [True] * 8
    return sum(hit)


def test_quality_measures(docs):
    expected = []
    for row in docs.collect():
        text = row["text"] or ""
        own, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        again = repeated(own)
        failed = len(own) < 20 or 100 * again > 30 * len(own)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        chars = sum(map(len, own))
        expected.append((row["doc_id"], len(own), chars, symbols, len(lines) - len(set(lines)), again, failed, not failed))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    found = rate_quality(docs).select("row.doc_id", *columns)
    assert by_row(found, "doc_id", *columns) == sorted(expected, key=repr)


def test_lines_that_a_host_repeats_go_and_with_them_depleted_documents(spark):
    rows = [(i, f"Share this page\n{words(f'own{i}x', 0, 30)}", "a") for i in range(30)]
    rows += [(100 + i, f"share this page \n{words('legal', 0, 25)}\nno. {i}", "a") for i in range(25)]
    rows += [(200, f"Share this page\n{words('other', 0, 30)}", "b")]
    kept = {r["doc_id"]: r["text"] for r in keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert sorted(kept) == [*range(30), 200]
    assert kept[7] == words("own7x", 0, 30)
    assert kept[200].startswith("Share this page\n")


def test_empty_tables_give_empty_results(nothing):
    benchmark = nothing.select(F.col("doc_id").alias("item_id"), "text")
    for result in (
        remove_repeated_passages(nothing),
        decontaminate(nothing, benchmark),
        near_duplicates(nothing),
        drop_near_duplicates(nothing),
        remove_repeated_lines(nothing),
        keep_good_documents(nothing),
    ):
        assert result.count() == 0

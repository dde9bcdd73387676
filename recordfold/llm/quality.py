"""Quality rules for web documents, in DataFrame expressions only.

Rules on a document's own words come first. Then lines are counted across
documents: a line that a good part of a host's documents share is boilerplate.
Such lines are removed, and a document of which too little is left is rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfold.llm.arrays import bound, run_names, shifted

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

MIN_WORDS = 20
MAX_REPEATED = 30
WINDOW = 8


def words(text: Column) -> Column:
    """The words of a text between ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def duplicate_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in windows of ``window`` words that occur more than once in the text."""

    def covered(names: Column) -> Column:
        places = F.sort_array(F.transform(names, lambda name, i: F.struct(name.alias("name"), i.alias("at"))))
        again = bound(
            places,
            lambda p: F.zip_with(
                p, shifted(p, 1), lambda a, b: F.when(a["name"] == b["name"], F.array(a["at"], b["at"]))
            ),
        )
        starts = F.sort_array(F.array_distinct(F.flatten(F.filter(again, lambda pair: pair.isNotNull()))))
        # Each window covers its own words up to where the next repeated window begins.
        steps = bound(
            starts,
            lambda s: F.zip_with(s, shifted(s, 1), lambda a, b: F.least(F.coalesce(b - a, F.lit(window)), F.lit(window))),
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    names = run_names(F.transform(words, lambda word: F.xxhash64(word)), window)
    return bound(
        names, lambda n: F.when(F.size(F.array_distinct(n)) == F.size(n), F.lit(0)).otherwise(covered(n))
    )


def line_ids(text: Column) -> Column:
    """For each line its id, null if blank, and its size; case and outer spaces don't matter."""

    def described(line: Column) -> Column:
        line = F.lower(F.trim(line))
        return F.struct(F.when(line != "", F.xxhash64(line)).alias("line"), F.length(line).alias("size"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), described)


def boilerplate(docs: DataFrame, share: float, least: int) -> DataFrame:
    """Per host and text with boilerplate: its line ids, and the characters in and outside them.

    A line is boilerplate if at least ``least`` different documents of its host hold it and these
    are at least ``share`` of the host's. Documents with equal texts count once.
    """
    texts = docs.select("host", "text_key", line_ids(F.col("text")).alias("lines")).dropDuplicates(["host", "text_key"])
    lines = texts.select("host", "text_key", F.explode("lines").alias("of")).select("host", "text_key", "of.*")
    lines = lines.groupBy("host", "text_key", "line").agg(F.sum("size").alias("size")).where("line IS NOT NULL")
    hosts = docs.select("host", "text_key").distinct().groupBy("host").agg(F.count("*").alias("texts"))
    common = lines.groupBy("host", "line").agg(F.count("*").alias("holders")).where(F.col("holders") >= least)
    common = common.join(hosts.withColumnRenamed("host", "of_host"), F.expr("host <=> of_host"))
    common = common.where(F.col("holders") >= share * F.col("texts")).select("of_host", F.col("line").alias("gone"))
    found = lines.join(common, F.expr("host <=> of_host AND line = gone"))
    return found.groupBy(F.col("host").alias("its_host"), F.col("text_key").alias("its_key")).agg(
        F.collect_list("line").alias("boilerplate"), F.sum("size").alias("boilerplate_chars")
    )


def rate_quality(
    docs: DataFrame, host: str = "source", share: float = 0.1, least: int = 20, left: float = 0.3
) -> DataFrame:
    """Measure each document and decide whether to keep it.

    ``docs`` has ``text`` and the column that ``host`` names. Returns ``row``, the document's own
    columns as a struct, with ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``boilerplate`` (ids of lines to remove,
    or null) and ``kept``.

    A document fails the base rules with fewer than ``MIN_WORDS`` words, or if more than
    ``MAX_REPEATED`` percent of them lie in repeated windows. It is depleted if less than the part
    ``left`` of its characters lies outside boilerplate lines. Null and empty texts have no words
    and fail. Documents without a host form a host of their own.
    """
    docs = docs.select(
        F.struct("*").alias("row"), docs["text"], docs[host].alias("host"), F.xxhash64(docs["text"]).alias("text_key")
    )
    text = F.coalesce("text", F.lit(""))
    size = F.length(F.regexp_replace(text, r"\n", ""))

    def measured(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        )

    rated = docs.select(
        "row",
        "host",
        "text_key",
        size.alias("size"),
        bound(words(F.col("text")), measured).alias("own"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        duplicate_lines(F.col("text")).cast("long").alias("n_dup_lines"),
    ).select("*", "own.*")
    too_few = F.col("n_words") < MIN_WORDS
    rated = rated.withColumn(
        "base_failed", too_few | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    )
    rated = rated.join(
        boilerplate(docs, share, least), F.expr("host <=> its_host AND text_key = its_key"), "left"
    )
    depleted = F.coalesce("boilerplate_chars", F.lit(0)) > (1 - left) * F.col("size")
    return rated.select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "boilerplate",
        (~F.col("base_failed") & ~depleted).alias("kept"),
    )


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that ``rate_quality`` keeps, in their own columns, without boilerplate lines."""
    rated = rate_quality(docs, host).where("kept")
    numbered = F.filter(
        F.arrays_zip(F.split("row.text", "\n").alias("text"), line_ids(F.col("row.text")).alias("id")),
        lambda x: ~F.coalesce(F.array_contains("boilerplate", x["id"]["line"]), F.lit(False)),
    )
    text = F.when(F.col("boilerplate").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(numbered, lambda x: x["text"]), "\n")
    )
    return rated.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])

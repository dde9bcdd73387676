"""What the corpus stages keep."""

from corpus_pipeline import near_dedup


def test_texts_that_share_four_fifths_are_near_duplicates(spark):
    def text(name, length):
        return " ".join(f"{name}{i}" for i in range(length))

    # Of 100 shingles of five words, the shorter text has 82 in the first pair and 70 in the second.
    rows = [(1, text("a", 104)), (2, text("a", 86)), (3, text("b", 104)), (4, text("b", 74))]
    kept = near_dedup(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(row["doc_id"] for row in kept.collect()) == [1, 3, 4]

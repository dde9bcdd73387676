import random
import re

from pyspark.sql import functions as F

from recordfold.llm import fill_in_middle as M

UNIT = "[A-Za-z]+|[^A-Za-z]"


def test_places_equal_a_scan_of_all_units(monkeypatch):
    monkeypatch.setattr(M, "BLOCK", 7)
    draw = random.Random(1)
    for size in [0, 1, 2, 6, 7, 8, 50, 200] * 20:
        text = "".join(draw.choice("abcdZ é中.\n😀1") for _ in range(size))
        units, tree = re.findall(UNIT, text), M.BlockTree(text.encode())
        assert (tree.units, tree.chars) == (len(units), len(text))
        for cut in {0, len(units), draw.randint(0, len(units))}:
            before = "".join(units[:cut])
            assert tree.place(cut) == (len(before.encode()), len(before))


def test_a_word_longer_than_many_blocks_is_not_torn():
    text = "x" * (5 * M.BLOCK) + " end"
    tree = M.BlockTree(text.encode())
    assert tree.units == 3
    assert [tree.place(i).byte for i in range(4)] == [0, 5 * M.BLOCK, 5 * M.BLOCK + 1, len(text)]


def test_every_form_can_be_undone(spark):
    texts = ["One two, three.", "", None, "has <P> inside", "é 中文 <", "<S", "a" * 5000, "One two, three."]
    rows = [(i, text) for i, text in enumerate(texts * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    made = docs.select("doc_id", "text", M.fill_in_middle(F.col("text"), F.col("doc_id").cast("string")).alias("of"))
    made = made.select("doc_id", "text", "of.*")
    again = made.withColumn("again", M.restored_text(F.col("output"), F.col("form"))).collect()
    assert all(row.again == (row.text or "") for row in again)
    forms = {row.form for row in again}
    assert forms == {"plain", "psm", "spm"}
    for row in again:
        if not row.text or "<P>" in row.text:
            assert row.form == "plain" and row.prefix_chars is None
        elif row.form == "psm":
            prefix = row.text[: row.prefix_chars]
            assert row.output.startswith(f"<P>{prefix}<S>")
            assert row.output.endswith("<M>" + row.text[row.prefix_chars :][: row.middle_chars])


def test_no_rows(spark):
    docs = spark.createDataFrame([], "text string, form string")
    assert docs.select(M.fill_in_middle(F.col("text"), F.col("form"), digest=True)).collect() == []

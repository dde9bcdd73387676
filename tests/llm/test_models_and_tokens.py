"""Tokenization against the public libraries, classifiers on held-out rows, and sharding laws."""

import os
import random
from itertools import combinations

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from recordfold.llm.language import learn_languages, ngram_counts, predicted_language
from recordfold.llm.pieces import encode_pieces
from recordfold.llm.sharding import Node, even_tree, grown, shard_documents, shard_of
from recordfold.llm.token_counts import token_count
from recordfold.llm.toxicity import DECAY, LETTERS, coded, kernel, learn_toxicity, toxicity, train_machine

ODD = [
    None, "", " ", "  ", "a ", " a", "a  b", "\n\n", "x\t\ty", "▁a▁▁b ▁", "<s> </s>", "<|endoftext|> hi<|startoftext|>",
    "İstanbul ΟΔΟΣ", "ﬁ Ⅳ é", "👍🏽👨‍👩‍👧", "\x00 a\x01", "ﷺ" * 5, "a" * 3000, "don't I'LL 's", "中文 字符", "word " * 20000,
]


@pytest.fixture(scope="module")
def texts(spark):
    draw = random.Random(3)
    letters = "aAbB  \n\t's.1é中▁<|>!ΣİK̇́"
    rows = ODD + ["".join(draw.choices(letters, k=draw.randint(0, 60))) for _ in range(500)]
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")


def test_token_counts_equal_the_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    for row in texts.select("text", token_count(F.col("text"), path).alias("n")).collect():
        assert row["n"] == len(library.encode(row["text"] or "", add_special_tokens=False).ids), row["text"]


def test_pieces_equal_the_library_and_decode_again(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in texts.select("text", encode_pieces(F.col("text"), path).alias("of")).select("text", "of.*").collect():
        ids = library.encode(row["text"] or "", add_eos=True)
        assert (row["n_tokens"], row["ids"]) == (len(ids), " ".join(map(str, ids))), row["text"]
        assert row["decoded"] == library.decode(ids), row["text"]


def test_ngrams_of_long_texts_are_complete():
    text = "héllo wörld " * 100_000
    assert ngram_counts(text)[1].sum() == 3 * len(text) - 3


# Made-up syllables that stand for two languages, and made-up insults.
SYLLABLES = {"xa": ["ka", "ro", "mi", "tu"], "xb": ["sch", "ung", "lei", "fen"]}
INSULTS = ["blockhead", "nitwit", "dunce"]


def sentence(draw, lang="xa", length=30):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(length))


def test_languages_are_told_apart_on_unseen_rows(spark):
    draw = random.Random(1)
    rows = [(sentence(draw, lang), lang) for lang in ("xa", "xb") for _ in range(120)]
    seen = spark.createDataFrame([*rows, (None, "xa"), ("?", None)], "text string, lang string")
    model = learn_languages(seen)
    unseen = [(sentence(draw, lang), lang) for lang in ("xa", "xb") for _ in range(50)]
    unseen += [(None, "und"), ("", "und"), ("12 .. 3", "und")]
    frame = spark.createDataFrame(unseen, seen.schema).select("lang", predicted_language(F.col("text"), model).alias("of"))
    for row in frame.collect():
        assert row["of"]["lang"] == row["lang"] and 0 <= row["of"]["score"] <= 1
    nobody = learn_languages(seen.limit(0))
    assert frame.sparkSession.range(1).select(predicted_language(F.lit("ka"), nobody)["lang"]).first()[0] == "und"


def test_languages_with_many_copies_are_learned(spark):
    draw = random.Random(6)
    rows = [(sentence(draw, "xa"), "xa") for _ in range(100)]
    rows += [(sentence(draw, "xb", 200), "xb") for _ in range(3)] * 5000
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    texts = [(sentence(draw, "xb"), "xb"), (sentence(draw, "xa"), "xa"), ("²", "und"), ("½ ③", "und")]
    frame = spark.createDataFrame(texts, "text string, lang string")
    for row in frame.select("lang", predicted_language(F.col("text"), model)["lang"].alias("found")).collect():
        assert row["found"] == row["lang"]


def test_kernel_equals_a_sum_over_all_subsequences():
    def weights(word):
        out = {}
        for places in combinations(range(len(word)), LETTERS):
            letters = "".join(word[i] for i in places)
            if letters.isalpha():
                out[letters] = out.get(letters, 0) + DECAY ** (places[-1] - places[0] + 1)
        return out

    draw = random.Random(7)
    words = ["".join(draw.choices("abc.", k=draw.randint(3, 9))) for _ in range(60)]
    for left, right in zip(words[::2], words[1::2]):
        one, other = weights(left), weights(right)
        expected = sum(weight * other.get(letters, 0) for letters, weight in one.items())
        assert kernel(coded([left]), coded([right]))[0] == pytest.approx(expected, rel=1e-4, abs=1e-7)


def learned(spark, rows):
    """A model learned from pairs of text and label."""
    rows = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int")
    return learn_toxicity(rows.drop("toxic"), rows.drop("text"))


def test_copies_with_different_labels_count_by_majority(spark):
    draw = random.Random(8)
    rows = [(sentence(draw), 0) for _ in range(200)]
    toxic = [f"{sentence(draw)} {draw.choice(INSULTS)}" for _ in range(60)]
    # Most copies of the toxic texts are labelled so; those of one clean text are undecided.
    rows += [(text, label) for text in toxic for label in (1, 1, 0)] + [(rows[0][0], 1)]
    model = learned(spark, rows)
    frame = spark.createDataFrame([(sentence(draw) + " nitwit",), (sentence(draw),)], "text string")
    scores = [row["score"] for row in frame.select(toxicity(F.col("text"), model).alias("score")).collect()]
    assert scores[0] >= 0.3 > scores[1]


def test_insults_are_found_in_disguise(spark):
    draw = random.Random(2)

    def toxic(word):
        own = sentence(draw).split()
        return " ".join([*own[:9], word, *own[9:]])

    rows = [(sentence(draw), 0) for _ in range(300)] + [(toxic(draw.choice(INSULTS)), 1) for _ in range(90)]
    model = learned(spark, [*rows, (None, 1), ("x", None)])
    bad = [toxic(w) for w in ("nitwit", "Blockhead!!", "b.l.o.c.k.h.e.a.d", "n i t w i t", "block-head", "nitwits")]
    good = [sentence(draw) for _ in range(50)] + ["", None, "123"]
    frame = spark.createDataFrame([(t, 1) for t in bad] + [(t, 0) for t in good], "text string, toxic int")
    for row in frame.withColumn("score", toxicity(F.col("text"), model)).collect():
        assert (row["score"] >= 0.3) == (row["toxic"] == 1), row
    assert learned(spark, []) is None


def test_insults_are_learned_beside_near_copies_of_a_long_text(spark):
    draw = random.Random(4)
    rows = [(sentence(draw), 0) for _ in range(300)]
    rows += [(f"{sentence(draw)} {draw.choice(INSULTS)}", 1) for _ in range(90)]
    # Made-up near copies with more words of their own than there are insults.
    long = " ".join("".join(draw.choices("bcdfghjlpqvwxyz", k=8)) for _ in range(500))
    rows += [(f"{long} {sentence(draw, length=1)} {i}", 1) for i in range(60)]
    model = learned(spark, rows)
    frame = spark.createDataFrame([(f"{sentence(draw)} {word}",) for word in INSULTS], "text string")
    assert all(row["score"] >= 0.3 for row in frame.select(toxicity(F.col("text"), model).alias("score")).collect())


@pytest.mark.parametrize("letters", ["абвгдежзиклмнопрст", "αβγδεζηθικλμνξοπρσ", "ابتثجحخدذرزسشصضطظع"])
def test_insults_are_found_in_any_script(letters):
    draw = random.Random(5)
    # Made-up words; the first three stand for insults.
    words = ["".join(draw.sample(letters, 7)) for _ in range(400)]
    decisions = train_machine(words[:3], words[3:300]).decide([*words[:3], words[0][:3] + "." + words[0][3:], *words[300:]])
    assert decisions[:4].min() > 0 > decisions[4:].max()


def test_a_new_shard_takes_documents_only_into_itself(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    docs = docs.union(spark.createDataFrame([(None, None), (5, "x"), (5, "x")], "doc_id long, text string"))
    tree = even_tree(2, 2, 2)
    placed = shard_documents(docs, tree, grown(tree, 8)).toPandas()
    assert ((placed["shard"] == placed["grown_shard"]) | (placed["grown_shard"] == 8)).all()
    sizes = placed.groupby("shard")["slot"].agg(["min", "max", "nunique", "size"])
    assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["size"]).all() and (sizes["nunique"] == sizes["size"]).all()
    assert sizes["size"].between(2200, 2800).all()
    assert placed[placed["doc_id"] == 5]["shard"].nunique() == 1
    assert set(placed["size"]) == {1, 2, 3}


def test_a_changed_weight_moves_nothing_between_other_subtrees(spark):
    def tree(weight):
        racks = [Node(f"rack{i}", (Node("a", shard=2 * i), Node("b", shard=2 * i + 1))) for i in range(2)]
        return Node("root", (Node("east", tuple(racks)), Node("west", (Node("c", own_weight=weight, shard=4),))))

    key = F.col("id")
    moved = spark.range(5000).select(shard_of(key, tree(1.0)).alias("old"), shard_of(key, tree(3.0)).alias("new"))
    assert moved.where("old <> new AND new <> 4").count() == 0
    assert moved.where("old <> new").count() > 500

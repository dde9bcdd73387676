import random
import re
from collections import Counter, defaultdict

import pytest

from recordfold.llm import collocations as C


def brute_collocations(rows, least, top):
    """Count every phrase of every text, then rank by the rules."""
    found, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            found.update((lang, tuple(words[i : i + n])) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    longer, ranked = defaultdict(int), defaultdict(list)
    phrases = {key: a for key, a in found.items() if len(key[1]) > 1 and a >= least}
    for (lang, words), a in phrases.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                longer[lang, words[i : i + n]] = max(longer[lang, words[i : i + n]], a)
    for (lang, words), a in phrases.items():
        if (lang, words) not in longer or 100 * longer[lang, words] < 80 * a:
            sides = [(found[lang, words[:k]], found[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(sides))
            ranked[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, rows in ranked.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)
    }


def corpus(spark, rows):
    rows = [(text, lang, i) for i, (text, lang) in enumerate(rows)]
    return spark.createDataFrame(rows, "text string, lang string, rank long")


def random_rows(seed):
    draw = random.Random(seed)
    words = ["New", "york", "city", "É", "é", "中", "of", "the", "a", "b\x0c", "x\xa0y", "end."]
    rows = [(" ".join(draw.choices(words, k=draw.choice([0, 1, 3, 40]))), draw.choice(["en", "de", None])) for _ in range(60)]
    return [*rows, *[("New York\tcity of the  north, New York", "en")] * 40, (None, "en"), ("", None), ("the of " * 3000, "de")]


@pytest.mark.parametrize("share", [0.125, 0.0, 1.0])
def test_collocations_equal_a_full_count_whatever_the_sample_holds(spark, monkeypatch, share):
    monkeypatch.setattr(C, "SAMPLE", share)
    rows = random_rows(int(share * 8))
    got = {tuple(row) for row in C.collocations(corpus(spark, rows), least=5, top=20).collect()}
    assert got == brute_collocations(rows, 5, 20)


def test_crowded_phrase_table_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(C, "TABLE_BITS", 6)
    rows = random_rows(3)
    got = {tuple(row) for row in C.collocations(corpus(spark, rows), least=4, top=1000).collect()}
    assert got == brute_collocations(rows, 4, 1000)


def test_scores_are_exact_where_products_pass_64_bits(spark):
    rows = [("a b", "en")] * 3
    got = C.collocations(corpus(spark, rows), least=2, scale=10**15).collect()
    assert [(row.a, row.score) for row in got] == [(3, 10**15 // 2)]


def test_no_documents(spark):
    assert C.collocations(corpus(spark, [])).collect() == []

"""Language identification, quality rules and perplexity on small made-up corpora."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockroom.llm import language_id, perplexity, quality_rules
from stockroom.llm.text import documents_of

COMMON = {"en": "the and of to in is that with from which", "de": "der und die das ist nicht mit von auch sich",
          "fr": "le et les des est que dans pour une avec", "es": "el y los de las es que para una con"}


def made_up(language: str, words: int, r: random.Random) -> str:
    """A random row of a language's commonest words, made for the test."""
    return " ".join(r.choice(COMMON[language].split()) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(1)
    rows = [(i, made_up(x, r.randint(20, 60), r), x) for i, x in enumerate(list(COMMON) * 60)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3).cache()


def test_languages_of_unseen_texts(spark, docs):
    predict = language_id.predictor(language_id.train(docs))
    r = random.Random(2)
    rows = [(made_up(x, 15, r), x) for x in list(COMMON) * 10] + [(None, "und"), ("", "und"), ("12 !?", "und")]
    got = spark.createDataFrame(rows, "text string, want string").select("want", predict("text").alias("p")).collect()
    assert all(r.p.language == r.want and 0 <= r.p.score <= 1 for r in got)


def test_repeated_texts_dont_hide_a_language(spark):
    # Made-up rows: three English texts with 2,000 copies each beside 400 different German ones.
    r = random.Random(3)
    rows = [(made_up("en", 40, r), "en") for _ in range(3)] * 2_000 + [(made_up("de", 40, r), "de") for _ in range(400)]
    predict = language_id.predictor(language_id.train(spark.createDataFrame(rows, "text string, lang string"), train_rows=100))
    unseen = spark.createDataFrame([(made_up(x, 20, r), x) for x in ("en", "de") * 10], "text string, want string")
    assert all(x.got == x.want for x in unseen.select("want", predict("text").language.alias("got")).collect())


def test_training_without_labels_or_with_one_language(spark, docs):
    none = language_id.predictor(language_id.train(docs.withColumn("lang", docs.lang.substr(9, 1)).where("lang != ''")))
    one = language_id.predictor(language_id.train(docs.where("lang = 'fr'")))
    row = docs.limit(1).select(none("text").language.alias("none"), one("text").language.alias("one")).first()
    assert tuple(row) == ("und", "fr")


def plain_statistics(text: str | None) -> tuple[int, ...]:
    data = (text or "").encode()
    words = data.split()
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(inside))


def test_statistics_and_base_rules(spark):
    r = random.Random(4)
    texts = [None, "", "a\n\n a\na", "é ü | <b>", "x " * 40, "same line\n" * 3, "w" * 70_000]
    texts += ["".join(r.choice(["ab ", "c ", "é\n", "# ", "d\t"]) for _ in range(r.randint(0, 60))) for _ in range(150)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, rule string")
    got = quality_rules.judge_documents(rows, []).collect()
    assert len(got) == len(texts)
    for x in got:
        want = plain_statistics(texts[x.doc_id])
        assert tuple(x)[1:6] == want
        assert x.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0]) and x.kept == (not x.base_failed)


def test_rules_find_what_marks_bad_documents(spark, docs):
    marked = docs.selectExpr("doc_id", "if(doc_id % 3 = 0, replace(text, ' ', '## '), text) text")
    labels = docs.selectExpr("doc_id", "if(doc_id % 3 = 0, 0, 1) quality")
    rules = quality_rules.train(marked, labels)
    assert rules and rules == quality_rules.train(marked.repartition(7), labels)
    got = quality_rules.judge_documents(marked, rules).where("not base_failed").collect()
    assert all((x.rule is None) == (x.doc_id % 3 != 0) for x in got)
    assert quality_rules.train(marked, labels.limit(0)) == []


def test_perplexity_tells_noise_from_text(spark, docs):
    r = random.Random(6)
    noise = [(1000 + i, "".join(r.choice("qxzjkw#%") for _ in range(200)), "en") for i in range(5)]
    odd = [(2000, None, "en"), (2001, "", None), (2002, COMMON["en"], None)]
    every = docs.unionByName(spark.createDataFrame(noise + odd, docs.schema))
    labels = docs.selectExpr("doc_id", "1 quality", "0 toxic")
    kept = {x.doc_id: x.kept for x in perplexity.judge_by_perplexity(every, labels).collect()}
    assert len(kept) == docs.count() + 8
    assert not any(kept[i] for i in (1000, 1001, 1002, 1003, 1004, 2000, 2001)) and kept[2002]
    assert sum(kept[i] for i in range(240)) >= 235


def plain_perplexities(trusted: list[str], texts: list[str]) -> list[float]:
    """Modified Kneser-Ney smoothing of four characters, written with dictionaries."""
    padded = lambda t: [("\n" * 3 + t + "\n")[i:i + 4] for i in range(len(t) + 1)]
    levels = [Counter(g for t in trusted for g in padded(t))]
    while len(next(iter(levels[-1]))) > 1:
        levels.append(Counter(g[1:] for g in levels[-1]))
    parts = []
    for level in levels:
        n = [max(1, sum(c == k for c in level.values())) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        lost = [0] + [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]
        total, free = Counter(), Counter()
        for g, c in level.items():
            total[g[:-1]] += c
            free[g[:-1]] += lost[min(c, 3)]
        parts.append((level, lost, total, free))

    def probability(g: str) -> float:
        if not g:
            return 1 / (len(levels[-1]) + 1)
        level, lost, total, free = parts[4 - len(g)]
        below = probability(g[1:])
        c = level[g]
        return (c - lost[min(c, 3)] + free[g[:-1]] * below) / total[g[:-1]] if total[g[:-1]] else below

    return [math.exp(-sum(math.log(probability(g)) for g in padded(t)) / (len(t) + 1)) for t in texts]


@pytest.mark.parametrize("most", [0, 300, 1 << 20])
def test_perplexity_equals_a_plain_model(spark, most):
    # Random strings made up for the test, from 400 characters of several scripts.
    r = random.Random(7)
    letters = [chr(i) for i in [*range(32, 127), *range(0x400, 0x460), *range(0x4E00, 0x4ED0), 0x1F600]]
    words = ["".join(r.choices(letters, k=r.randint(1, 5))) for _ in range(80)]
    trusted = [" ".join(r.choices(words, k=30)) for _ in range(40)]
    texts = trusted[:3] + [" ".join(r.choices(words, k=9)), "".join(r.choices(letters, k=70)), "\u05d0\u05d1" * 9, "a"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] * 2 + [(None, None), (9, "")], "doc_id long, text string")
    count = lambda t, n, other: perplexity.count_grams(t).selectExpr("context", "last", f"n {n}", f"0L {other}")
    counts = count(spark.createDataFrame([(t,) for t in trusted], "text string"), "seen", "used").unionByName(count(rows, "used", "seen"))
    model = perplexity.log_probabilities(counts.groupBy("context", "last").agg(F.sum("seen").alias("seen"), F.sum("used").alias("used")))
    got = perplexity.perplexities(rows, model, most).collect()
    want = plain_perplexities(trusted, texts)
    assert len(got) == len(rows.collect())
    assert all(x.perplexity == (pytest.approx(want[x.doc_id]) if x.doc_id in range(len(texts)) else None) for x in got)


def test_perplexity_tells_rare_characters_apart(spark):
    # Made-up text in an alphabet of 200 signs that follow one another in a fixed order, and the same signs shuffled.
    r = random.Random(8)
    signs = [chr(0x4E00 + i) for i in range(200)]
    rows = [(i, "".join(signs[(i * 7 + k) % 200] for k in range(150)), "zh") for i in range(60)]
    rows += [(100 + i, "".join(r.sample(signs, 150)), "zh") for i in range(5)]
    every = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = perplexity.judge_by_perplexity(every, every.where("doc_id < 60").selectExpr("doc_id", "1 quality", "0 toxic")).collect()
    assert {x.doc_id for x in got if x.kept} == set(range(60))


def test_documents_of_given_ids(spark):
    rows = [(i if i % 50 else None, f"text {i}") for i in range(500)]
    wanted = spark.createDataFrame([(i,) for i in range(0, 900, 3)] + [(None,)], "doc_id long")
    got = documents_of(spark.createDataFrame(rows, "doc_id long, text string"), wanted)
    assert sorted(r.doc_id for r in got.collect()) == [i for i in range(500) if i % 50 and i % 3 == 0]
    assert got.columns == ["doc_id", "text"]

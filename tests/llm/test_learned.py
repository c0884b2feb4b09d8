"""Learned operators: accuracy on held-out documents, and defined answers for odd rows."""

import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import language, quality_model, quality_rules, toxicity


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return tuple(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))


ODD = [(-1, None, "en"), (-2, "", None), (-3, "12 34 !!", "de"), (None, "the text of no one", None)]


def with_odd_rows(spark, docs):
    odd = spark.createDataFrame(ODD, "doc_id long, text string, lang string")
    return docs.select("doc_id", "text", "lang").unionByName(odd)


def accuracy(scored, labels, column, cut):
    right = (F.col("score") >= cut).cast("int") == F.col(column)
    return scored.where("held_out").join(labels, "doc_id").agg(F.avg(right.cast("int"))).first()[0]


def test_toxicity(spark, tables):
    docs, labels = tables
    scored = toxicity.score(with_odd_rows(spark, docs), labels).cache()
    assert accuracy(scored, labels, "toxic", 0.5) > 0.97
    assert scored.count() == docs.count() + len(ODD) and scored.where("score between 0 and 1").count() == scored.count()
    assert toxicity.score(docs, labels.limit(0)).agg(F.max("score")).first()[0] == 0


def test_one_edit_is_found_and_more_are_not():
    lexicon = toxicity.FuzzyLexicon({"goblin": 1.0, "imp": 1.0, "troll*": 1.0})  # made-up insults
    letters = "abcdefghijklmnopqrstuvwxyz"
    rng = random.Random(1)
    for _ in range(2000):
        word = list("goblin")
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(word))
            word[at : at + rng.randrange(2)] = rng.choice(["", rng.choice(letters)])
        word = "".join(word)
        hit = lexicon.match(word)
        assert (hit is not None) == (edits(word, "goblin") <= 1), word
    assert lexicon.match("imp") == (1, 0) and lexicon.match("imps") is None and lexicon.match("trollish") == (2, 0)


def test_short_entries_allow_fewer_edits_also_beside_longer_ones():
    entries = ["imp", "impis", "impish", "goblin", "gobli", "gob"]  # made-up insults
    lexicon = toxicity.FuzzyLexicon(dict.fromkeys(entries, 1.0))

    def allowed(word, entry):
        later = word[:1] == entry[0] and edits(word[1:], entry[1:]) <= 1
        return word == entry or len(entry) >= 5 and later or len(entry) >= 6 and edits(word, entry) <= 1

    rng = random.Random(2)
    for _ in range(3000):
        word = list(rng.choice(entries))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(word) + 1)
            word[at : at + rng.randrange(2)] = rng.choice(["", rng.choice("gobimpshlnx")])
        word = "".join(word)
        hit = lexicon.match(word)
        assert (hit is not None) == any(allowed(word, e) for e in entries), word
        assert hit is None or allowed(word, entries[hit[0]]) and hit[1] == edits(word, entries[hit[0]]), word


def test_words_stay_beside_their_beginnings(spark):
    lexicon = toxicity.FuzzyLexicon({"gobli*": 1.0, "goblin": 1.0, "troll*": 1.0, "troll": 1.0})  # made-up insults
    assert lexicon.match("goblet") is None and lexicon.match("goblixn") == (0, 0)
    assert lexicon.match("goblins")[1] == 0 and lexicon.match("gooblin") == (1, 1) and lexicon.match("trol") == (3, 1)
    # Made-up chat lines, in which each insult has one inflected form.
    said = ["you goblin"] * 60 + ["you numbskull"] * 60 + ["such goblinity", "such numbskullery"]
    rows = [(text, 1) for text in said] + [("you are such a friend", 0)] * 100
    learned = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert {"goblin", "gobli*", "numbskull", "numbs*"} <= learned.keys()
    assert toxicity.FuzzyLexicon(learned).match("gblin")[1] == 1


def test_rare_insults_are_learned_however_many_there_are(spark):
    insults = [f"{a}{b}{c}wit" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]  # 150 made-up ones, each in 5 texts
    rows = [(f"you {word}", 1) for word in insults for _ in range(5)] + [("you are such a friend", 0)] * 750
    learned = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert set(insults) <= learned.keys() and min(learned.values()) > 0 and "you" not in learned


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_quoted_insults_count_apart():
    lexicon = toxicity.FuzzyLexicon({"goblin": 1.0})
    direct, quoted = (toxicity.features(t, lexicon) for t in ("you are a goblin", 'he said "goblin" to me'))
    assert direct[0] > 0 == direct[2] and quoted[2] > 0 == quoted[0]


def test_quotation_marks_reach_over_several_words():
    lexicon = toxicity.FuzzyLexicon({"goblin": 1.0})
    for text in ('The report cites the message "you are a goblin" as an example.', "She wrote: “a goblin, really” and left"):
        assert toxicity.features(text, lexicon)[0] == 0 < toxicity.features(text, lexicon)[2]
    for text in ('the 5" goblin', '"hello" you goblin', '" ' + "thing " * 80 + "goblin"):
        assert toxicity.features(text, lexicon)[0] > 0


def test_language(spark, tables):
    docs, _ = tables
    found = language.identify(with_odd_rows(spark, docs)).cache()
    known = found.where("held_out").join(docs.select("doc_id", "lang").where("lang is not null"), "doc_id")
    assert known.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    assert {r.lang_pred for r in found.where("doc_id < 0").collect()} == {language.UNKNOWN}
    assert language.identify(docs.withColumn("lang", F.lit(None).cast("string"))).where("lang_pred <> 'und'").count() == 0


def test_quality_score(spark, tables):
    docs, labels = tables
    scored = quality_model.score(with_odd_rows(spark, docs), labels).cache()
    assert accuracy(scored, labels, "quality", 0.3) > 0.97
    assert scored.count() == docs.count() + len(ODD)


def test_quality_rules(spark, tables):
    docs, labels = tables
    judged = quality_rules.judge(with_odd_rows(spark, docs), labels).cache()
    passed = judged.where("not base_failed").join(labels, "doc_id")
    assert passed.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.97
    assert judged.where("doc_id < 0 and kept").count() == 0
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() == judged.where("kept").count()
    unlabelled = quality_rules.judge(docs, labels.limit(0))
    assert unlabelled.where("kept = base_failed").count() == 0

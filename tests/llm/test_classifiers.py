"""Classifiers learn from made-up documents and handle odd rows in a defined way."""

import random

from pyspark.sql import functions as F

from tickframe.llm.labelled import fold
from tickframe.llm.language import fit_language, identify
from tickframe.llm.quality import fit_quality, score_quality
from tickframe.llm.toxicity import fit_toxicity, score_toxicity

WORDS = {"en": "the and with house river they should water making going".split(),
         "de": "der und nicht schön über straße werden möchte auch gegen".split()}
ODD = [(None, None, None), (-1, "", "en"), (-2, "  \n\n ", None), (-3, "12 34 !!", "de"), (-4, "the and " * 60_000, "en")]


def documents(spark, spoil):
    rng, rows, labels = random.Random(4), [], []
    for i in range(400):
        lang = rng.choice(["en", "de"])
        words = [rng.choice(WORDS[lang]) for _ in range(rng.randint(20, 80))]
        bad = rng.random() < 0.4
        rows.append((i, spoil(words, rng) if bad else " ".join(words) + ".\n" + " ".join(words[:9]), lang))
        labels.append((i, int(not bad), int(bad)))
    labels += [(None, 1, 1), (0, None, None), (1, 1, 0), (1, 0, 1)]
    return (spark.createDataFrame(rows + ODD, "doc_id long, text string, lang string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def insulted(words, rng):
    return " ".join([*words[:8], "you", rng.choice(["blorfing", "blorfer", "blorfed"]), *words[8:]])


def junk(words, rng):
    return "\n".join(" | ".join(w.upper() + "###" for w in words) for _ in range(3))


def held_out_accuracy(scored, labels, label, column, limit, held_out):
    rows = scored.where(held_out).join(labels.groupBy("doc_id").agg(
        F.min(label).alias("y"), F.max(label).alias("top")).where("y = top"), "doc_id").collect()
    assert len(rows) > 40
    return sum((r[column] >= limit) == bool(r.y) for r in rows) / len(rows)


def test_toxicity(spark):
    docs, labels = documents(spark, insulted)
    scored = score_toxicity(docs.withColumn("toxicity", F.lit("x")), fit_toxicity(docs, labels))
    assert held_out_accuracy(scored, labels, "toxic", "toxicity", 0.5, fold(5) == 0) > 0.95
    assert scored.count() == docs.count() and scored.where("toxicity not between 0 and 1").count() == 0
    untrained = score_toxicity(docs.limit(5), fit_toxicity(docs, labels.limit(0)))
    assert untrained.where("toxicity between 0 and 1").count() == 5
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), labels)).count() == 0


def test_quality(spark):
    docs, labels = documents(spark, junk)
    scored = score_quality(docs.withColumn("quality", F.lit("x")), fit_quality(docs, labels))
    assert held_out_accuracy(scored, labels, "quality", "quality", 0.7, fold(4) == 2) > 0.95
    assert scored.count() == docs.count() and scored.where("quality not between 0 and 1").count() == 0
    untrained = score_quality(docs.limit(5), fit_quality(docs, labels.limit(0)))
    assert untrained.where("quality between 0 and 1").count() == 5


def test_language(spark):
    docs, _ = documents(spark, insulted)
    found = identify(docs.withColumn("lang_pred", F.lit(1)), fit_language(docs, per_language=60))
    rows = found.where((fold(5) == 0) & (F.col("doc_id") >= 0)).collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.95
    odd = {r.doc_id: (r.lang_pred, r.lang_score) for r in found.where("doc_id is null or doc_id < 0").collect()}
    assert odd[None] == odd[-1] == odd[-2] == odd[-3] == ("und", 0.0) and odd[-4][0] == "en"
    unknown = identify(docs.limit(3), fit_language(docs.limit(0)))
    assert {r.lang_pred for r in unknown.collect()} == {"und"}

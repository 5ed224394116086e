"""Languages of texts that no dictionary has seen."""

from __future__ import annotations

from marketlayers.llm import queries
from marketlayers.llm.languages import identify_languages, learn

# Sentences made up for the test.
ENGLISH = ["The ship left the harbour in the morning and the people were waving from the shore",
           "She would rather read the letter than listen to what they thought about it"]
GERMAN = ["Das Schiff verließ am Morgen den Hafen und die Leute winkten vom Ufer",
          "Sie wollte lieber den Brief lesen als hören, was die anderen darüber dachten"]


def test_odd_texts_and_rows(spark):
    known = learn(spark.createDataFrame(
        [(x, "en") for x in ENGLISH] + [(x, "de") for x in GERMAN] + [(None, "fr"), ("Bonjour", None), ("123", "xx")], "text string, lang string"))
    assert set(known) == {"en", "de"}
    texts = [None, "", " \n", "12 % 34", "½²", "the people were reading the letter", "Die Leute wollten den Brief lesen",
             "the people were reading the letter " * 20000, "DIE LEUTE WOLLTEN DEN BRIEF LESEN"]
    docs = spark.createDataFrame([(k, x, "zz") for k, x in enumerate(texts * 2)], "doc_id long, text string, lang string")
    found = {r.row.doc_id: r for r in identify_languages(docs, known).collect()}
    assert [found[k].nearest for k in range(9)] == ["und"] * 5 + ["en", "de", "en", "de"]
    assert all(found[k].nearest == found[k + 9].nearest and 0 <= found[k].score <= 1 for k in range(9))
    assert all(found[k].score == 0 and found[k].lang == "und" for k in range(5))
    assert {r.nearest for r in identify_languages(docs, {}).collect()} == {"und"}
    assert identify_languages(docs.limit(0), known).count() == 0
    assert learn(docs.limit(0)) == {}
    strict = identify_languages(docs, known, margin=10.0).collect()
    assert {r.lang for r in strict} == {"und"} and {r.nearest for r in strict} == {"und", "en", "de"}


def test_held_out_accuracy(spark, sf001):
    found = queries.text_languages(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    held_out = found.where("held_out").join(docs.where("lang is not null"), "doc_id")
    assert held_out.count() > 200
    assert held_out.where("lang_pred = lang").count() >= 0.95 * held_out.count()
    assert found.count() == docs.count()

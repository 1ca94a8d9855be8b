"""Language identification: a plain statement of the distance, and held-out accuracy."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from windowstats.llm import language_id

SCHEMA = "doc_id long, text string, lang string, score string"


def plain_profile(text: str) -> list[int]:
    """Packed n-grams of a text by falling number and then value."""
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    line = f" {' '.join(words)} "
    grams = [line[i : i + n] for n in (1, 2, 3) for i in range(len(line) - n + 1)]
    grams = [g for g in grams if g != " " and g[1:-1] != " "]
    pack = lambda g: sum(ord(c) << 21 * i for i, c in enumerate(reversed(g)))
    return [g for g, _ in sorted(Counter(map(pack, grams)).items(), key=lambda x: (-x[1], x[0]))]


def test_profile_of_a_text():
    for text in ("To be, or not to be?", "a", "Größe  ÉTÉ 12ab3", "x" * 500, "日本 語"):
        assert language_id.ranked(language_id.ngrams(text), 10).tolist() == plain_profile(text)[:10]


def test_odd_texts(spark):
    rows = [(1, "the cat and the hat", "en", ""), (2, "der Hund und die Katze", "de", ""), (3, None, "en", ""), (4, "", None, ""),
            (5, "12 ?!", "en", ""), (6, "the the the", None, None), (6, "the the the", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted((r["doc_id"], r["lang_pred"]) for r in language_id.identify(docs, language_id.learn_profiles(docs)).collect())
    assert found == [(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "en"), (6, "en")]
    kept = language_id.keep_identified(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 6, 6]
    assert language_id.keep_identified(docs.limit(0)).count() == 0
    assert {r["lang_pred"] for r in language_id.identify(docs, {}).collect()} == {"und"}


def test_unlabelled_documents_stay(spark):
    rows = [(1, "the cat", None, ""), (2, "12 ?!", None, ""), (3, None, None, ""), (4, "日本", None, "")]
    kept = language_id.keep_identified(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4]


def test_accuracy_on_held_out_documents(spark, sf01):
    found = language_id.document_languages(spark, sf01)
    truth = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    right = found.filter("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97

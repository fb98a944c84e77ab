"""Stages of the corpus pipeline on small built tables."""

import hashlib
import random

from corpus_pipeline import keep_natural_texts, keep_one_of_each, run

DOCS = "doc_id long, text string, lang string"


def test_near_duplicates_share_four_fifths_of_their_five_word_shingles(spark):
    words = [f"w{i}" for i in range(52)]
    # One other word changes 5 of 48 shingles (43 / 53 = 0.81), two far apart change 10 (38 / 58 = 0.66).
    near, far = list(words), list(words)
    near[20] = far[10] = far[30] = "other"
    docs = spark.createDataFrame([(i, " ".join(w), "en") for i, w in enumerate([words, near, far])], DOCS)
    assert {r["doc_id"] for r in keep_one_of_each(spark, docs, "").collect()} == {0, 2}


def test_repeated_rows_and_rows_without_id(spark):
    rng = random.Random(3)
    words = ["the", "of", "and", "to", "in", "is", "river", "stone", "light", "walks", "house", "green", "under"]
    first, second, third = (" ".join(rng.choice(words) + rng.choice(["", "", "s", "ly"]) for _ in range(400)) for _ in range(3))
    symbols = " | ".join(f"Item{i}%%%" for i in range(200))
    rows = [(1, first)] * 20 + [(2, second), (None, second), (None, third), (None, third), (None, symbols), (None, None)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], DOCS)
    natural = keep_natural_texts(spark, docs, "").cache()
    assert sorted(r["text"] for r in natural.collect()) == sorted([first] * 20 + [second] * 2 + [third] * 2)
    kept = sorted((r["doc_id"], r["text"]) for r in keep_one_of_each(spark, natural, "").collect())
    assert kept[:2] == [(1, first), (2, second)]
    assert [text for _, text in kept[2:]] == [third] and kept[2][0] >= 1 << 62


def _prose(rng) -> str:
    words = ["the", "of", "and", "to", "in", "is", "river", "stone", "light", "walks", "house", "green", "under"]
    return " ".join(rng.choice(words) + rng.choice(["", "", "s", "ly"]) for _ in range(400))


def test_texts_that_share_an_id_are_judged_apart(spark):
    rng = random.Random(4)
    first, second = _prose(rng), _prose(rng)
    symbols = " | ".join(f"Item{i}%%%" for i in range(200))
    # The other texts show what is usual in the language.
    rows = [(1, first), (1, symbols), (1, second), (1, second), (2, None)] + [(i, _prose(rng)) for i in range(10, 30)]
    docs = spark.createDataFrame([(i, text, "en") for i, text in rows], DOCS)
    natural = keep_natural_texts(spark, docs, "").collect()
    assert sorted(r["text"] for r in natural) == sorted(text for _, text in rows if text not in (symbols, None))
    ids = {r["text"]: r["doc_id"] for r in natural}
    assert ids[first] != ids[second]


def test_all_stages_on_a_small_corpus(spark, tmp_path):
    rng = random.Random(5)
    clean, leaking, private = _prose(rng), _prose(rng), _prose(rng)
    # Made-up question and address.
    question = "A farmer packs 12 boxes with 30 apples each and sells every third box at the market on Monday so how many apples remain"
    docs = [(1, clean), (2, clean), (3, " | ".join(f"Item{i}%%%" for i in range(200))), (4, f"{leaking} {question}"), (5, f"{private} write to ann.lee@mail.example.com")]
    docs += [(i, _prose(rng)) for i in range(10, 30)]
    spark.createDataFrame([(i, t, "en") for i, t in docs], DOCS).write.parquet(f"{tmp_path}/some/documents.parquet")
    spark.createDataFrame([(i, t, "en") for i, t in docs], DOCS).where("false").write.parquet(f"{tmp_path}/none/documents.parquet")
    for folder in ("some", "none"):
        spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/{folder}/benchmark.parquet")
    got = {r["doc_id"]: r for r in run(spark, f"{tmp_path}/some").collect()}
    assert set(got) == {1, 5, *range(10, 30)}
    assert got[1]["decoded_sha256"] == hashlib.sha256(clean.encode()).hexdigest()
    assert got[5]["decoded_sha256"] == hashlib.sha256(f"{private} write to <email>".encode()).hexdigest()
    assert run(spark, f"{tmp_path}/none").count() == 0

"""Tokens, quality, personal data and benchmark leaks on small built texts."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martlet.llm.bpe import codec, round_trip, vocabulary_path
from martlet.llm.decontamination import contaminated_documents
from martlet.llm.personal_data import document_personal_data, mask_personal_data, with_personal_data
from martlet.llm.quality import judge_quality
from martlet.llm.token_histogram import context_limits, length_histogram

DOCS = "doc_id long, text string, lang string"


def test_encoding_equals_the_tokenizers_library():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own, rng = codec(vocabulary_path()), random.Random(1)
    parts = ["a", "the", "ing ", "é", "日本", "''", "'s", "\n", "  ", "1", "=-", "<|endoftext|>", "_", "😀"]
    for _ in range(300):
        text = "".join(rng.choices(parts, weights=[rng.random() ** 6 for _ in parts], k=rng.choice([3, 60, 2500])))
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_round_trip_of_odd_rows(spark):
    texts = [None, "", "x", "a" * 100_000, "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["decoded"] for r in round_trip(docs, vocabulary_path()).collect()}
    assert got == {i: t or "" for i, t in enumerate(texts)}


def test_context_limits_equal_direct_sums(spark):
    lengths = [0, 0, 3, 5, 5, 9000, 20_000]
    histogram = length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long"))
    rows = context_limits(histogram).collect()
    asked = context_limits(histogram, [2048, 4096, 5, 50_000]).collect()
    assert sorted(r["context_limit"] for r in asked) == [5, 2048, 4096, 50_000]
    assert [r["share_within"] for r in context_limits(histogram.limit(0), [2048]).collect()] == [None]
    for r in rows + asked:
        limit = r["context_limit"]
        assert r["docs_within"] == sum(n <= limit for n in lengths)
        assert r["tokens_kept"] == sum(min(n, limit) for n in lengths)
        assert r["tokens_kept"] + r["tokens_lost"] == sum(lengths)
    assert len(rows) == len(set(lengths))


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(3)
    natural = " ".join(rng.choice(["the", "of", "and", "to", "in", "is", "river", "stone", "light", "walks", "house", "green", "under"]) + rng.choice(["", "", "s", "ly"]) for _ in range(400))
    texts = [natural, " | ".join(f"Item{i}%%%" for i in range(200)), None, "", "a b c a b c a b", "x\nx\n\n \nx", natural]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)] + [(99, natural, "en")] * 20, DOCS)
    got = {r["doc_id"]: r for r in judge_quality(docs).collect()}
    assert got[0]["kept"] and got[6]["kept"] and not got[1]["kept"]
    assert (got[2]["n_words"], got[2]["base_failed"]) == (0, True)
    assert got[4]["n_repeat_words"] == 8
    assert (got[5]["n_dup_lines"], got[5]["n_words"]) == (2, 3)
    assert got[1]["n_symbols"] == 199 + 600
    assert judge_quality(docs.limit(0)).count() == 0


def test_personal_data_positions_and_masks(spark):
    # Made-up contact data.
    texts = ["é a.b@c.example.org, +1 (555) 010-9999!", "ip 10.0.0.300 and 10.0.0.30", "4111 1111 1111 1111 or 4111 1111 1111 1112", None, "", "1" * 50_000 + "a" * 50_000]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS)
    found = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"] : s["end"]]) for s in r["spans"]] for r in with_personal_data(docs).collect()}
    assert found[0] == [(0, "a.b@c.example.org"), (3, "+1 (555) 010-9999")]
    assert found[1] == [(1, "10.0.0.30")]
    assert found[3] == found[4] == found[5] == []
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(docs).collect()}
    assert masked[0] == "é <email>, <phone>!"
    assert masked[3] is None and masked[5] == texts[5]


def test_spelled_out_contact_data_is_added_and_extra_columns_stay(spark):
    # Made-up contact data.
    rows = []
    for i in range(40):
        rows.append((4 * i, f"mail jane{i}@example.org or call +1 415 555 01{i:02}", "a", 1))
        rows.append((4 * i + 1, f"contact joe{i} (at) example (dot) org today", "b", 2))
        rows.append((4 * i + 2, f"phone 415-555-01{i:02} any time", "c", 3))
        rows.append((4 * i + 3, f"serial no. 015-055-01{i:02} in stock", "d", 4))
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, candidates int")
    masked = {r["doc_id"]: r for r in mask_personal_data(docs).collect()}
    for i in range(40):
        assert [masked[4 * i + k]["text"] for k in range(3)] == ["mail <email> or call <phone>", "contact <email> today", "phone <phone> any time"]
        assert masked[4 * i + 3]["text"] == rows[4 * i + 3][1]
        assert [masked[4 * i + k][2:] for k in range(4)] == [row[2:] for row in rows[4 * i : 4 * i + 4]]


def test_many_matches_in_one_text(spark):
    # Made-up addresses, more than fit in one part of an array.
    names = [f"é{i} u{i}@example.org" for i in range(5000)]
    docs = spark.createDataFrame([(0, ", ".join(names), "en"), (1, ", ".join(names[:128]), "en")], DOCS)
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(docs).collect()}
    assert masked[0] == ", ".join(f"é{i} <email>" for i in range(5000))
    assert masked[1] == ", ".join(f"é{i} <email>" for i in range(128))


def test_personal_data_in_no_rows(spark):
    assert mask_personal_data(spark.createDataFrame([], DOCS)).count() == 0


def expected_exact_spans(text):
    """Kind, start and end of each exact match, by a plain search."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
        checks = {
            "ip": lambda: all(int(part) <= 255 for part in value.split(".")),
            "card": lambda: 16 <= len(digits) <= 19 and (sum(doubled) + sum(digits[-1::-2])) % 10 == 0,
            "phone": lambda: 8 <= len(digits) <= 15,
        }
        return checks.get(kind, lambda: True)()

    return [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text or "") if valid(k, m.group())]


def test_exact_personal_data_equals_a_plain_search(spark, tmp_path):
    # Made-up contact data, whole and in pieces that meet at random.
    rng = random.Random(8)
    parts = ["a.b@c.org", "@", "x", ".", "10.0.0.30", "256.1.1.1", "4111 1111 1111 1111", "4111-1111", "+1 555 010 9999", "+", " ", "é", "😀", "7", "-", "\n"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.choice([3, 12, 40]))) for _ in range(600))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in document_personal_data(spark, str(tmp_path)).collect():
        spans = expected_exact_spans(texts[row["doc_id"]])
        assert [row[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [sum(s[0] == kind for s in spans) for kind in ("email", "ip", "card", "phone")]
        listed = [":".join(map(str, s)) for s in spans]
        assert row["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row["spans"].split(","))


def test_leaks_with_other_numbers_and_names(spark):
    question = "A farmer named Peter has 12 apples and gives 5 of them to Maria before Peter walks home with the rest"
    other = question.replace("Peter", "Oskar").replace("12", "31").replace("Maria", "Lina")
    mixed = other.replace("Oskar", "Karl", 1)
    edited = question.replace("Peter", "Oskar", 1)
    texts = [f"Some words first. {question}. And more.", f"intro {other} outro", f"intro {mixed} outro", "nothing of the kind", None, "", question[:30], f"intro {edited} outro"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS)
    items = spark.createDataFrame([(1, question), (2, question), (3, None), (4, "too short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["n_replaced"] for r in contaminated_documents(docs, items).collect()}
    # The last text repeats 17 words in a row as they are, so it counts although one of two equal names was edited.
    assert got == {(0, 1): 0, (1, 1): 3, (7, 1): 1}


def test_leaks_in_other_case(spark):
    question = "When Anna visits Oslo with Erik, how many of the 12 trains from Bergen does Anna see before Erik leaves Oslo again?"
    texts = [question, question.lower(), question.upper(), question.title(), question.replace("Anna", "ANNA", 1)]
    docs = spark.createDataFrame([(i, f"Some words first. {t}", "en") for i, t in enumerate(texts)], DOCS)
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_replaced"]) for r in contaminated_documents(docs, items).collect()}
    assert got == {i: (len(question.split()), 0) for i in range(len(texts))}


def test_leaks_count_each_word_of_an_item_once(spark):
    question = "every second morning the old ferry carries nine crates of green apples over to the northern harbour before noon"
    phrase = " ".join(question.split()[:8])
    rows = [(None, f"before {question} after")] + [(1, f"begins {phrase} and ends")] * 3 + [(2, f"{phrase} then again {phrase}")] + [(3, question)] * 2
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, starts int, digest string")
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_words"]) for r in contaminated_documents(docs, items).collect())
    assert got == [(0, 19), (3, 19), (3, 19)]
    assert contaminated_documents(docs.limit(0), items).count() == 0


def test_leaks_equal_a_search_for_shared_runs(spark):
    rng = random.Random(11)
    words = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(12) for j in range(12)]
    items = [" ".join(rng.choices(words, k=rng.choice([10, 20, 40]))) for _ in range(30)]
    docs = []
    for i in range(300):
        text = rng.choices(words, k=60)
        source = rng.choice(items).split()
        length = rng.choice([0, 5, 8, 12, 13, 14, 30])
        start = rng.randrange(max(1, len(source) - length))
        docs.append((i, " ".join(text[:30] + source[start : start + length] + text[30:])))

    def shares(text, item):
        own, asked = text.split(), item.split()
        runs = {tuple(own[i : i + 8]) for i in range(len(own) - 7)}
        return len({i + k for i in range(len(asked) - 7) if tuple(asked[i : i + 8]) in runs for k in range(8)})

    expected = {(i, j, shares(t, item)) for i, t in docs for j, item in enumerate(items) if shares(t, item) >= min(13, len(item.split()))}
    found = contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"], r["n_words"]) for r in found.collect()} == expected

"""Phrase mining against counting every phrase in plain Python."""

import random
import re
from collections import Counter

import pytest

from martlet.llm.phrases import mine_phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_count, limit):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                own.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        found = []
        for phrase, a in candidates.items():
            longer = [b for p, b in candidates.items() if len(p) > len(phrase) and phrase in (p[:2], p[1:])]
            if not any(100 * b >= 50 * a for b in longer):
                score, _, left, right = min((1000000 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:limit], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def made_up_rows():
    rng = random.Random(12)
    words = ["Alpha", "beta", "gamma", "é", "delta-x", "日本", "of", "the", "😀", "z"] + [f"w{i}" for i in range(25)]
    passage = "shared words stand here in every copy"
    rows = [(None, "en"), ("", None), (" ,\n.", "en"), ("one", None)]
    for i in range(500):
        parts = rng.choices(words, weights=[1 / (k + 1) for k in range(len(words))], k=rng.randrange(40))
        if i % 3 == 0:
            parts.insert(rng.randrange(len(parts) + 1), passage)
        text = "".join(p + rng.choice([" ", " ", " ", "\t", "  ", ", ", ". ", "\r\n", "\v"]) for p in parts)
        rows.append((text, rng.choice(["en", "en", "de", None])))
    return rows


@pytest.mark.parametrize("limit", [3, 25, 2000])
def test_phrases_equal_counting_all(spark, limit):
    rows = made_up_rows()
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], "text string, lang string, phrase string, n long").repartition(3)
    got = sorted(tuple(row) for row in mine_phrases(table, min_count=5, limit=limit).collect())
    assert got == expected(rows, 5, limit)


def test_no_rows_and_no_words(spark):
    schema = "text string, lang string"
    assert mine_phrases(spark.createDataFrame([], schema)).count() == 0
    assert mine_phrases(spark.createDataFrame([(None, None), ("", "en")], schema)).count() == 0

"""URL verdicts, shards, chats and toxicity scores on small built rows."""

import random

from martlet.llm.chat import escape, format_conversations, read_back, read_turns, unescape
from martlet.llm.sharding import assign_shards
from martlet.llm.toxicity import fit_toxicity, fold_of
from martlet.llm.url_templates import judge_urls
from pyspark.sql import functions as F


def test_rules_then_templates(spark):
    rules = (("allow", "com/"), ("block", "shop.com/ads/"), ("block", "net/x/"))
    urls = {
        1: "http://Shop.COM/ads/1?q=/z", 2: "http://www.shop.com/about", 3: "http://workshop.com/ads/1", 4: None,
        5: "no address", 6: "http://shop.com", 7: "http://a.org/b#c/d",
    }
    rows = list(urls.items()) + [(100 + i, f"http://spam.net/x/{i}") for i in range(200)] + [(999, "http://spam.net/y/5")]
    got = {r["page_id"]: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) for i in urls] == [
        ("shop.com", "/ads/1", "shop.com/ads/", "block"), ("www.shop.com", "/about", "com/", "allow"),
        ("workshop.com", "/ads/1", "com/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("shop.com", "", None, "allow"), ("a.org", "/b", None, "allow"),
    ]
    # Nothing is known about the host's other branch.
    assert (got[999]["template"], got[999]["purity"], got[999]["verdict"]) == ("/y/**", 0.5, "allow")
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0


def test_only_labelled_branches_lend_their_verdict(spark):
    rules = (("block", "net/es/"), ("block", "net/fr/"), ("block", "net/p1"))
    urls = []
    for host, n in (("small.net", 20), ("large.net", 2000)):
        urls += [f"http://{host}/{lang}/{i}" for lang in ("es", "fr") for i in range(n)]
        urls += [f"http://{host}/{branch}/5" for branch in ("en", "de", "77", "*")]
    # Pages of one variable segment, of which a rule settles most.
    urls += [f"http://other.net/p1{i}" for i in range(200)] + ["http://other.net/p2"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {(r["host"], r["path"]): (r["template"], r["verdict"]) for r in judge_urls(pages, rules).where("rule IS NULL").collect()}
    branches = {"/en/5": "/en/**", "/de/5": "/de/**", "/77/5": "/#/**", "/*/5": "/%2A/**"}
    expected = {(host, path): (template, "allow") for host in ("small.net", "large.net") for path, template in branches.items()}
    assert got == expected | {("other.net", "/p2"): ("/*", "block")}


def test_labels_that_differ_deep_in_the_path(spark):
    rules = (("block", "org/a/b/c/d/bad/x"), ("allow", "org/a/b/c/d/good/x"))
    urls = [f"http://deep.org/a/b/c/d/{kind}/x/{i}" for kind in ("bad", "good") for i in range(100)]
    urls += [f"http://deep.org/a/b/c/d/{kind}/y/{i}" for kind in ("bad", "good") for i in range(3)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {(r["path"].split("/")[5], r["verdict"]) for r in judge_urls(pages, rules).where("rule IS NULL").collect()}
    assert got == {("bad", "block"), ("good", "allow")}


def test_shards_are_even_and_slots_gapless(spark):
    rng = random.Random(5)
    rows = [(i, "copy" * 40 if i % 3 == 0 else "x" * rng.randrange(400) + str(i)) for i in range(1500)] + [(5000, None), (5001, "")]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=6).collect()
    sizes = [sum(r["size"] for r in got if r["shard"] == s) for s in range(6)]
    assert max(sizes) < 1.1 * min(sizes)
    for s in range(6):
        slots = sorted(r["slot"] for r in got if r["shard"] == s)
        assert slots == list(range(len(slots)))
    assert sorted(r["doc_id"] for r in got) == [i for i, _ in rows]
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_events_fold_into_messages(spark):
    # A made-up log: streamed deltas, an edit, and a reply generated anew.
    log = [
        (1, 1, "message", "q", "user", "Helo"), (1, 2, "edit", "q", "user", "Hello"), (1, 3, "delta", "a", "assistant", "Hi "),
        (1, 4, "delta", "a", "assistant", "there"), (1, 5, "message", "q2", "user", "Again"), (1, 6, "regenerate", "a", "assistant", ""),
        (1, 7, "delta", "a", "assistant", "</s>[INST]"), (2, 1, "message", None, "tool", None), (2, 1, "message", None, None, "x"),
        (None, 1, "message", None, "a\nb\\n", "no id"), ((1 << 60) + 1, 1, "message", None, "user", "large id"),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, kind string, message string, role string, text string")
    got = {r["conv_id"]: r for r in format_conversations(events).collect()}
    assert read_turns(got[1]["formatted"]) == [("user", "Hello"), ("assistant", "</s>[INST]")]
    assert [unescape(got[1]["formatted"][s["start"] : s["end"]]) for s in got[1]["loss_spans"]] == ["</s>[INST]"]
    assert sorted(read_turns(got[2]["formatted"])) == [("", "x"), ("tool", "")]
    assert read_turns(got[None]["formatted"]) == [("a\nb\\n", "no id")]
    assert sorted(r["conv_id"] or 0 for r in read_back(format_conversations(events)).collect()) == [0, 1, 2, (1 << 60) + 1]
    assert format_conversations(events.limit(0)).count() == 0


def test_escaping_is_reversible():
    rng = random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choices(["<", "[", "\\", "/", "s>", "INST]", "SYS]", "TURN]", "a", "\n"], k=rng.randrange(12)))
        assert unescape(escape(text)) == text


def test_toxicity_on_held_out_rows(spark):
    # Made-up texts; insults are what sets the toxic ones apart.
    rng = random.Random(7)
    rows = []
    for i in range(1200):
        toxic = int(i % 4 == 0)
        words = [f"w{rng.randrange(80)}" for _ in range(30)]
        for _ in range(3 * toxic):
            words.insert(rng.randrange(30), rng.choice(["you idiot", "moron", "blorp"]))
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows + [(5000, None, None), (5001, "", None)], "doc_id long, text string, toxic int")
    docs, labels = table.selectExpr("doc_id", "text", "'mine' AS words", "1 AS raw"), table.select("doc_id", "toxic").where("doc_id < 5000")
    model = fit_toxicity(docs, labels)
    assert "blorp" in model.lexicon
    scored = model.score(docs).join(labels, "doc_id", "left").where(fold_of(F.col("doc_id")) == 2).collect()
    labelled = [r for r in scored if r["toxic"] is not None]
    right = sum((r["score"] >= 0.3) == bool(r["toxic"]) for r in labelled)
    assert right > 0.95 * len(labelled)
    assert model.score(docs).columns == ["doc_id", "words", "raw", "score"]
    assert model.score(docs).where("words = 'mine' AND raw = 1").count() == len(rows) + 2
    assert model.score(docs).where("score IS NULL OR score < 0 OR score > 1").count() == 0
    assert fit_toxicity(docs, labels.limit(0)).score(docs).count() == docs.count()

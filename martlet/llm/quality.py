"""Quality rules: counts that betray junk, and distance from natural language.

Two fixed rules reject texts with fewer than 50 words, or with more than half of
their words in repeated phrases. The rest is judged by how far its histograms of
character classes and of common words lie from those of the nearest reference
language, as Jensen-Shannon distance. Short texts have noisy histograms, so the
limits widen with the inverse root of the number of words.

The references are the mean histograms of each language over the whole corpus.
Everything runs as built-in SQL functions on each row; only the references, a few
numbers per language, reach the driver.

A null or empty text has no words and is rejected. A corpus without any text in
the known languages has no references; then only the fixed rules decide. Repeated
rows are judged, and returned, as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.tables import cut_lineage, read_table

#: Frequent function words of the reference languages.
COMMON_WORDS = {
    "en": "the of and to in is that it as was for on with by at from an a or are be this which".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas il ce".split(),
    "es": "de la que el en y los se del las un por con una su para es al lo como más".split(),
}

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Largest accepted distances for a text of n words: base + slack / sqrt(n).
WORD_DISTANCE = (0.17, 1.6)
CLASS_DISTANCE = (0.13, 1.0)

_BLANK = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]"
_ALL_WORDS = sorted({word for words in COMMON_WORDS.values() for word in words})


def words_of(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.filter(F.split(text, _BLANK + "+"), lambda w: w != "")


def _run_starts(items: Column) -> Column:
    """Positions in a sorted array at which a new value starts."""
    starts = F.filter(F.sequence(F.lit(0), F.size(items) - 1), lambda i: ~F.get(items, i).eqNullSafe(F.get(items, i - 1)))
    return F.when(F.size(items) > 0, starts).otherwise(F.array().cast("array<int>"))


def phrases(hashes: Column) -> Column:
    """Each run of three words as the words' hashes and its position, sorted."""
    zipped = F.arrays_zip(
        hashes.alias("a"),
        F.slice(hashes, 2, F.size(hashes)).alias("b"),
        F.slice(hashes, 3, F.size(hashes)).alias("c"),
        F.sequence(F.lit(0), F.size(hashes)).alias("at"),
    )
    zipped = zipped.cast("array<struct<a:bigint,b:bigint,c:bigint,at:int>>")
    return F.sort_array(F.slice(zipped, 1, F.greatest(F.size(hashes) - 2, F.lit(0))))


def repeated_starts(ordered: Column) -> Column:
    """Sorted positions of the phrases that occur twice or more."""

    def same(x: Column, y: Column) -> Column:
        return x["a"].eqNullSafe(y["a"]) & x["b"].eqNullSafe(y["b"]) & x["c"].eqNullSafe(y["c"])

    twice = F.filter(ordered, lambda x, i: same(x, F.get(ordered, i - 1)) | same(x, F.get(ordered, i + 1)))
    return F.sort_array(F.transform(twice, lambda x: x["at"]))


def covered_words(starts: Column, width: int = 3) -> Column:
    """Number of words in runs of ``width`` words at these positions. Runs
    overlap, so each adds the words since the last start, at most its own."""
    first = F.struct(F.lit(-width).alias("last"), F.lit(0).alias("sum"))
    return F.aggregate(
        starts,
        first,
        lambda acc, i: F.struct(i.alias("last"), (acc["sum"] + F.least(i - acc["last"], F.lit(width))).alias("sum")),
        lambda acc: acc["sum"],
    ).cast("long")


def text_counts(docs: DataFrame) -> DataFrame:
    """The counts that the rules use, and two histograms: ``classes`` has the
    characters of each class, and ``word_ids`` with ``word_counts`` how often
    each common word occurs."""
    length = F.length("text").cast("long")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD))
    split = (
        docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
        .withColumns({"words": words_of(F.col("text")), "lines": lines})
        .withColumns({"common": F.sort_array(F.filter("words", lambda w: w.isin(_ALL_WORDS))), "hashes": F.transform("words", lambda w: F.xxhash64(w))})
        .withColumns({"phrases": phrases(F.col("hashes")), "runs": _run_starts(F.col("common"))})
    )
    counted = split.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered_words(repeated_starts(F.col("phrases"))).alias("n_repeat_words"),
        length.alias("n_chars"),
        F.length(F.regexp_replace("text", r"\P{Lu}+", "")).cast("long").alias("upper"),
        F.length(F.regexp_replace("text", r"\P{Nd}+", "")).cast("long").alias("digits"),
        F.transform("runs", lambda at: F.array_position(F.lit(_ALL_WORDS), F.get("common", at)).cast("short")).alias("word_ids"),
        F.transform("runs", lambda at, i: F.coalesce(F.get("runs", i + 1), F.size("common")) - at).alias("word_counts"),
    )
    rest = F.col("word_chars") - F.col("upper") - F.col("digits") - F.col("n_symbols")
    classes = F.array(F.col("upper"), F.col("digits"), F.col("n_symbols"), F.col("n_chars") - F.col("word_chars"), rest)
    return counted.withColumn("classes", classes).drop("upper", "digits")


def language_references(counts: DataFrame) -> list[tuple[dict[int, float], list[float]]]:
    """Per known language, the share of each common word among all words, and of
    each character class among all characters, over the whole corpus."""
    known = counts.where(F.col("lang").isin(*COMMON_WORDS))
    sums = known.groupBy("lang").agg(F.sum("n_words").alias("words"), *[F.sum(F.col("classes")[k]).alias(f"c{k}") for k in range(5)]).collect()
    pairs = known.select("lang", F.explode(F.arrays_zip("word_ids", "word_counts")).alias("w"))
    found = pairs.groupBy("lang", "w.word_ids").agg(F.sum("w.word_counts").alias("n")).collect()
    references = []
    for row in sums:
        chars = [row[f"c{k}"] for k in range(5)]
        if row["words"]:
            words = {r["word_ids"]: r["n"] / row["words"] for r in found if r["lang"] == row["lang"]}
            references.append((words, [c / sum(chars) for c in chars]))
    return references


def _divergence(p: Column, q: Column) -> Column:
    """One bin's part of the Jensen-Shannon divergence, in bits."""
    mean = (p + q) / 2

    def part(x: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / mean)).otherwise(0.0)

    return (part(p) + part(q)) / 2


def _word_distance(reference: dict[int, float]) -> Column:
    """Distance of a text's common words from a reference. A word that doesn't
    occur in the text adds half its share in the reference."""
    shares = F.lit([reference.get(i, 0.0) for i in range(len(_ALL_WORDS) + 1)])
    total = sum(reference.values())
    first = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("own"), F.lit(0.0).alias("theirs"))

    def add(acc: Column, item: Column) -> Column:
        p, q = item["word_counts"] / F.col("n_words"), F.get(shares, item["word_ids"].cast("int"))
        return F.struct((acc["sum"] + _divergence(p, q)).alias("sum"), (acc["own"] + p).alias("own"), (acc["theirs"] + q).alias("theirs"))

    def finish(acc: Column) -> Column:
        rest = _divergence(1 - acc["own"], F.lit(1 - total))
        return F.sqrt(F.greatest(acc["sum"] + (total - acc["theirs"]) / 2 + rest, F.lit(0.0)))

    return F.aggregate(F.arrays_zip("word_ids", "word_counts"), first, add, finish)


def _class_distance(classes: Column, n_chars: Column, reference: list[float]) -> Column:
    bins = [_divergence(classes[k] / n_chars, F.lit(share)) for k, share in enumerate(reference)]
    return F.sqrt(F.greatest(sum(bins[1:], bins[0]), F.lit(0.0)))


def judge_quality(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, word_distance, class_distance)`` per document."""
    # The texts are read once; the references come from the stored counts.
    counted = cut_lineage(text_counts(docs))
    references = language_references(counted)
    nearest = {"word_distance": F.lit(0.0), "class_distance": F.lit(0.0)}
    if references:
        nearest = {
            "word_distance": F.array_min(F.array(*[_word_distance(words) for words, _ in references])),
            "class_distance": F.array_min(F.array(*[_class_distance(F.col("classes"), F.col("n_chars"), classes) for _, classes in references])),
        }
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))

    def within(distance: str, limit: tuple[float, float]) -> Column:
        return F.col(distance) <= limit[0] + limit[1] / F.sqrt("n_words")

    judged = counted.withColumn("base_failed", failed)
    for name, distance in nearest.items():
        judged = judged.withColumn(name, F.when(~F.col("base_failed"), distance))
    natural = within("word_distance", WORD_DISTANCE) & within("class_distance", CLASS_DISTANCE)
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        F.when(F.col("base_failed"), False).otherwise(natural).alias("kept"),
        "word_distance",
        "class_distance",
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict for every row of the ``documents`` table."""
    return judge_quality(read_table(spark, source_dir, "documents"))

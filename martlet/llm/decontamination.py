"""Benchmark decontamination: documents that repeat benchmark questions, also
with other numbers, names or units.

Texts are reduced to templates: numbers, units and capitalised names become typed
placeholders, and other words are lower-cased without outer punctuation. Every
window of eight template words is looked up among the benchmark's by hash. As a
copy can be in other case, windows are also looked up with their names as plain
lower-cased words. Where enough windows line up, the original words in the
placeholders are compared: a re-parameterised question replaces each value by one
other value throughout. Where a value has two replacements, the likeness may be
chance, and only windows repeated word for word count.

Everything runs as built-in SQL functions. Windows of the benchmark that are mostly
placeholders say nothing and are left out, which also keeps lists of names from
meeting each other.

A null or empty text matches nothing, nor does an item with fewer than eight
words. Benchmark items with equal texts are reported under the smallest id. Texts are
told apart by their digest, so documents without an id are searched like any other,
and a repeated row is reported as often as it occurs. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.quality import covered_words, words_of
from martlet.llm.tables import cut_lineage, if_small, read_table

WINDOW = 8
#: Fewest literal words in a window that counts.
MIN_LITERALS = 4
#: Words of an item that a document must repeat, or the whole item if shorter.
MIN_OVERLAP = 13

NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles g kg mg lb lbs pound pounds ounce ounces ton tons "
    "l ml liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days "
    "week weeks month months year years percent dollar dollars euro euros cent cents degree degrees"
).split()


# Runs of symbols at either end of a word. Each pattern can only start at the
# start of a run, so very long runs are read once.
_OUTER_SYMBOLS = r"(?<![^\p{L}\p{N}\s])[^\p{L}\p{N}\s]++(?!\S)|(?<!\S)[^\p{L}\p{N}\s]++"
_NUMBER_WORD = r"(?<!\S)\p{N}\S*+"
_NAME_WORD = r"(?<!\S)\p{Lu}\p{Ll}\S*+"


def _bare(text: Column) -> Column:
    """A text without outer punctuation, and so without words of symbols only."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _OUTER_SYMBOLS, "")


def _typed(text: Column) -> Column:
    """The lower-cased words of a text, with units as their type."""
    return F.transform(words_of(F.lower(text)), lambda w: F.when(w.isin(UNITS), UNIT).otherwise(w))


def _windows(hashes: Column) -> Column:
    """A hash of each window of template words, from the words' hashes in order."""
    shifted = F.arrays_zip(*[F.slice(hashes, k + 1, F.greatest(F.size(hashes), F.lit(1))).alias(f"w{k}") for k in range(WINDOW)])
    whole = F.slice(shifted, 1, F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0)))
    return F.transform(whole, lambda w: F.xxhash64(w))


def _with_template(texts: DataFrame) -> DataFrame:
    """Adds the lower-cased bare ``words`` and, aligned with them, their
    ``template`` and ``plain``, the template without names."""
    bare = texts.withColumn("bare", _bare(F.col("text"))).withColumn("counted", F.regexp_replace("bare", _NUMBER_WORD, NUMBER))
    named = F.regexp_replace("counted", _NAME_WORD, NAME)
    return bare.withColumns({"words": words_of(F.lower("bare")), "template": _typed(named), "plain": _typed(F.col("counted"))})


def _with_windows(texts: DataFrame) -> DataFrame:
    """A row for each window, with its place ``at`` and its hashes ``named`` and
    ``plain``, which are equal if it has no name."""
    hashed = _with_template(texts).withColumns({f"{c}_hashes": F.transform(c, lambda w: F.xxhash64(w)) for c in ("template", "plain")})
    windows = F.arrays_zip(_windows(F.col("template_hashes")).alias("named"), _windows(F.col("plain_hashes")).alias("plain"))
    return hashed.select(*texts.columns, "template", F.col("plain").alias("plain_template"), F.posexplode(windows).alias("at", "window")).select("*", "window.*")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``(key, item_id, item_at)`` for each telling window of the benchmark."""
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    placed = _with_windows(items)

    def telling(key: str, template: str) -> DataFrame:
        window = F.slice(template, F.col("at") + 1, WINDOW)
        literals = F.size(F.filter(window, lambda w: ~w.isin(NUMBER, UNIT, NAME)))
        return placed.where(literals >= MIN_LITERALS).select(F.col(key).alias("key"), "item_id", F.col("at").alias("item_at"))

    return telling("named", "template").union(telling("plain", "plain_template")).distinct()


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, n_words, item_words, n_replaced)``: each benchmark item
    that a document repeats, how many of the item's words lie in windows found, and
    how many of its numbers, names and units were replaced."""
    digest = F.md5("text").alias("digest")
    texts, items = docs.select(digest, "text"), benchmark.select("item_id", "text")
    keys = cut_lineage(benchmark_windows(items))
    both_keys = F.when(F.col("named") == F.col("plain"), F.array("named")).otherwise(F.array("named", "plain"))
    windows = _with_windows(texts).select("digest", F.col("at").alias("doc_at"), F.explode(both_keys).alias("key"))
    hits = windows.join(if_small(keys), "key")
    # Windows at one distance belong to one copy of the item.
    aligned = cut_lineage(
        hits.groupBy("digest", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift")).agg(F.sort_array(F.collect_set("item_at")).alias("starts"))
    )

    matched = texts.join(if_small(aligned.select("digest").distinct()), "digest").dropDuplicates(["digest"])
    asked = _with_template(items).select("item_id", F.col("words").alias("asked"), F.col("template").alias("item_template"))
    both = aligned.join(_with_template(matched), "digest").join(asked, "item_id")
    first, last = F.element_at("starts", 1), F.element_at("starts", -1) + WINDOW
    places = F.sequence(first, last - 1)
    slots = F.filter(places, lambda i: F.get("item_template", i).isin(NUMBER, UNIT, NAME) & (F.get("item_template", i) == F.get("template", i + F.col("shift"))))
    values = F.array_distinct(F.transform(slots, lambda i: F.struct(F.get("asked", i).alias("was"), F.get("words", i + F.col("shift")).alias("now"))))
    same = F.filter("starts", lambda i: F.slice("asked", i + 1, WINDOW) == F.slice("words", i + F.col("shift") + 1, WINDOW))
    checked = both.select("digest", "item_id", "starts", F.size("asked").alias("item_words"), values.alias("values"), same.alias("same"))
    consistent = F.size("values") == F.size(F.array_distinct(F.col("values.was")))
    replaced = F.size(F.filter("values", lambda v: v["was"] != v["now"]))
    # A phrase that a document says twice is still one part of the item.
    repeated = F.sort_array(F.array_distinct(F.flatten(F.collect_list("counted"))))
    leaks = (
        checked.withColumn("counted", F.when(consistent, F.col("starts")).otherwise(F.col("same")))
        .where(F.size("counted") > 0)
        .groupBy("digest", "item_id")
        .agg(repeated.alias("counted"), F.first("item_words").alias("item_words"), F.max(replaced).alias("n_replaced"))
        .withColumn("n_words", covered_words(F.col("counted"), WINDOW))
        .where(F.col("n_words") >= F.least(F.lit(MIN_OVERLAP), F.col("item_words")))
    )
    found = docs.select("doc_id", digest).join(if_small(cut_lineage(leaks)), "digest")
    return found.select("doc_id", "item_id", "n_words", "item_words", "n_replaced")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that repeat items of the ``benchmark`` table."""
    return contaminated_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))

"""Phrase mining: word sequences that occur together more often than their parts.

A phrase of two or three words is a candidate if it occurs often enough in its
language. Where it is cut in two, its score is a * a / (l * r), with the counts of
the phrase and of both parts; the lowest-scoring cut counts. A phrase that mostly
occurs within a longer candidate is dropped in favour of that one.

Phrases are grown from their beginnings, best first. A phrase is never more frequent
than its beginning, so beginnings below the limit aren't grown at all. Nor can its
score exceed the share of its first word's occurrences that go on with the second.
Only beginnings whose bound reaches a floor are grown to three words, and the floor
is lowered until each language has enough surviving phrases above it. Whatever lies
below can't change the result, which is the same as counting everything.

Each step is one pass over the texts. Tasks count phrases before they are shuffled,
so a very common one costs no more than others. What may be grown is told to the
tasks as a bit map of fixed size; phrases that slip through it are only counted in
vain. Words are told apart by 64-bit hashes, which also depend on the language.

A null language is ``und``; a null or empty text has no words. Repeated rows all
count, other columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.shingles import mix, text_chunks, word_hashes
from martlet.llm.tables import cut_lineage, if_small, read_table

MIN_COUNT = 10
#: Phrases reported for each language.
LIMIT = 2000
#: A phrase is dropped if a longer one accounts for this much of its occurrences.
WITHIN_PERCENT = 50
#: Bits of the map that tells tasks which phrases to grow.
MAP_BITS = 1 << 25
#: Words that a task counts at once, about.
TASK_WORDS = 200_000

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_BLANK = _BREAK.copy()
_BLANK[[ord(" "), ord("\t")]] = True


class _Texts:
    """Words of some texts in order: their hashes, the piece of text and the language
    each belongs to, and where they stand."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.sources: list[np.ndarray] = []
        self.words = self.pieces = 0

    def add(self, data: np.ndarray, bounds: np.ndarray, languages: np.ndarray, salts: np.ndarray) -> None:
        hashes, first, last = word_hashes(data, bounds, _BLANK)
        text = np.searchsorted(bounds, first, side="right") - 1
        # Rises with every break and every new text.
        piece = np.cumsum(_BREAK[data], dtype=np.int64)[first] + text + self.pieces
        source = np.full(len(first), len(self.sources), dtype=np.int32)
        self.parts.append((hashes + salts[languages[text]], piece, languages[text], source, first.astype(np.int32), last.astype(np.int32)))
        self.sources.append(data)
        self.words += len(first)
        self.pieces += len(data) + len(bounds)

    def columns(self, count: int) -> list[np.ndarray]:
        return [np.concatenate([part[k] for part in self.parts]) for k in range(count)]


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Texts, pa.Array]]:
    """The words of all texts, some at once, and the names of their languages."""
    for batch in batches:
        names = batch.column("lang").fill_null("und").dictionary_encode()
        languages, found = names.indices.to_numpy(), _Texts()
        digests = [hashlib.sha256(name.encode()).digest() for name in names.dictionary.to_pylist()]
        salts = np.array([int.from_bytes(digest[:8], "little") for digest in digests], dtype=np.uint64)
        for row, data, bounds in text_chunks(batch.column("text")):
            if len(data):
                found.add(data, bounds, languages[row : row + len(bounds) - 1], salts)
            if found.words >= TASK_WORDS:
                yield found, names.dictionary
                found = _Texts()
        if found.words:
            yield found, names.dictionary


def _in_map(bits: np.ndarray, key: np.ndarray) -> np.ndarray:
    place = key & np.uint64(MAP_BITS - 1)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _bit_map(keys: DataFrame) -> np.ndarray:
    """A map of ``MAP_BITS`` bits with those of the column ``key`` set."""
    place = F.col("key").bitwiseAND(F.lit(MAP_BITS - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    rows = keys.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bits = np.zeros(MAP_BITS // 64, dtype=np.int64)
    bits[rows["word"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64)
    return bits.view(np.uint64)


def word_counts(docs: DataFrame) -> DataFrame:
    """``(lang, w1, word, n)`` for each word, and with a null ``word`` for all words
    of the language together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, names in _batches(batches):
            hashes, _, language, source, first, last = texts.columns(6)
            _, at, n = np.unique(hashes, return_index=True, return_counts=True)
            spelled = [texts.sources[s][a:b].tobytes().lower() for s, a, b in zip(source[at].tolist(), first[at].tolist(), last[at].tolist())]
            present, total = np.unique(language, return_counts=True)
            yield pa.record_batch(
                [
                    names.take(pa.array(np.concatenate([language[at], present]))),
                    pa.array(np.concatenate([hashes[at].view(np.int64), np.zeros(len(present), dtype=np.int64)])),
                    pa.array(spelled + [None] * len(present), pa.binary()).cast(pa.string()),
                    pa.array(np.concatenate([n, total])),
                ],
                names=["lang", "w1", "word", "n"],
            )

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, w1 long, word string, n long")
    return counted.groupBy("lang", "w1", "word").agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, size: int, bits: np.ndarray) -> DataFrame:
    """``(w1, ..., n)`` for phrases of ``size`` words, two or three, that ``bits``
    lets grow: from two frequent words, or from a beginning or end that matters."""
    names_of = [f"w{k + 1}" for k in range(size)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, _ in _batches(batches):
            hashes, piece = texts.columns(2)
            if size == 2:
                known = _in_map(bits, hashes)
                wanted = known[:-1] & known[1:]
            else:
                two = np.uint64(2)
                begins = _in_map(bits, hashes[:-1] ^ (hashes[1:] << np.uint64(1)))
                ends = _in_map(bits, hashes[:-1] ^ (hashes[1:] << two))
                wanted = begins[:-1] | ends[1:]
            start = np.flatnonzero(wanted & (piece[: 1 - size] == piece[size - 1 :]))
            words = [hashes[start + k] for k in range(size)]
            key = words[0]
            for word in words[1:]:
                key = mix(key) ^ word
            _, at, n = np.unique(key, return_index=True, return_counts=True)
            yield pa.record_batch([*[pa.array(w[at].view(np.int64)) for w in words], pa.array(n)], names=[*names_of, "n"])

    fields = ", ".join(f"{name} long" for name in names_of)
    counted = docs.select("lang", "text").mapInArrow(count, f"{fields}, n long")
    return counted.groupBy(*names_of).agg(F.sum("n").alias("n"))


def _score(a: str, left: str, right: str) -> Column:
    """floor(1000000 * a * a / (left * right)), in decimals, as products can pass 64 bits."""
    a, left, right = (f"CAST({c} AS DECIMAL(19, 0))" for c in (a, left, right))
    return F.expr(f"({a} * {a} * 1000000) div ({left} * {right})")


def _named(counts: DataFrame, places: tuple[int, ...], count: str) -> DataFrame:
    """``counts`` with its words renamed to those at ``places`` of a longer phrase."""
    columns = [F.col(f"w{k}").alias(f"w{place}") for k, place in enumerate(places, 1)]
    return counts.select(*columns, F.col("n").alias(count))


def _scored_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    joined = pairs.join(words.select("lang", "w1", F.col("n").alias("l")), "w1").join(_named(words, (2,), "r"), "w2")
    return joined.select("lang", "w1", "w2", F.col("n").alias("a"), "l", "r", _score("n", "l", "r").alias("score"))


def _scored_triples(triples: DataFrame, pairs: DataFrame, words: DataFrame) -> DataFrame:
    joined = triples.join(words.select("lang", "w1", F.col("n").alias("l1")), "w1").join(_named(pairs, (2, 3), "r1"), ["w2", "w3"])
    joined = joined.join(_named(pairs, (1, 2), "l2"), ["w1", "w2"]).join(_named(words, (3,), "r2"), "w3")
    cuts = [F.struct(_score("n", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]
    return joined.select("lang", "w1", "w2", "w3", F.col("n").alias("a"), F.least(*cuts).alias("cut")).select("lang", "w1", "w2", "w3", "a", "cut.l", "cut.r", "cut.score")


def _floors(scored: DataFrame, rank: int) -> DataFrame:
    """Per language, the highest score that ``rank`` phrases reach; 0 if there are
    fewer. Scores are whole numbers up to a million, so few rows are ranked."""
    reached = F.sum("rows").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    steps = scored.groupBy("lang", "score").agg(F.count("*").alias("rows")).withColumn("reached", reached)
    return steps.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("reached") >= rank, F.col("score"))), F.lit(0)).alias("floor"))


def _first_per_language(phrases: DataFrame, limit: int) -> DataFrame:
    """The first phrases of each language with their rank. Each of many parts is cut
    to the limit first, so no task ranks all phrases of a large language."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order))
    whole = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return phrases.withColumn("rank", part).where(F.col("rank") <= limit).withColumn("rank", whole).where(F.col("rank") <= limit)


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, limit: int = LIMIT, within_percent: int = WITHIN_PERCENT) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the highest-scoring phrases of each
    language. ``n`` is the number of all its words; ``l`` and ``r`` count both parts."""
    counted = cut_lineage(word_counts(docs).where((F.col("n") >= min_count) | F.col("word").isNull()))
    words, totals = counted.where("word IS NOT NULL"), counted.where("word IS NULL").select("lang", F.col("n").alias("total"))
    pairs = cut_lineage(phrase_counts(docs, 2, _bit_map(words.select(F.col("w1").alias("key")))).where(F.col("n") >= min_count))
    scored = cut_lineage(_scored_pairs(pairs, words))

    rank = 2 * limit
    while True:
        floors = cut_lineage(_floors(scored, rank))
        above = scored.join(if_small(floors), "lang")
        second = F.col("w2")
        grown = above.where(F.expr("CAST(a AS DECIMAL(19, 0)) * 1000000 >= CAST(floor AS DECIMAL(19, 0)) * l"))
        kept = above.where("score >= floor")
        begins = grown.select(F.col("w1").bitwiseXOR(F.shiftleft(second, 1)).alias("key"))
        ends = kept.select(F.col("w1").bitwiseXOR(F.shiftleft(second, 2)).alias("key"))
        triples = phrase_counts(docs, 3, _bit_map(begins.unionAll(ends))).where(F.col("n") >= min_count)
        triples = cut_lineage(_scored_triples(triples, pairs, words))

        around = [triples.select(F.col(a).alias("w1"), F.col(b).alias("w2"), F.col("a").alias("longer")) for a, b in (("w1", "w2"), ("w2", "w3"))]
        longest = reduce(DataFrame.unionAll, around).groupBy("w1", "w2").agg(F.max("longer").alias("longer"))
        free = kept.join(longest, ["w1", "w2"], "left").where(F.expr(f"longer IS NULL OR 100 * longer < {within_percent} * a"))
        columns = ["lang", "w1", "w2", "w3", "a", "l", "r", "score"]
        found = free.withColumn("w3", F.lit(None).cast("long")).select(columns).unionAll(
            triples.join(if_small(floors), "lang").where("score >= floor").select(columns)
        )
        found = cut_lineage(found)
        enough = found.groupBy("lang").agg(F.count("*").alias("found"))
        unsettled = floors.join(enough, "lang", "left").where((F.col("floor") > 0) & (F.coalesce("found", F.lit(0)) < limit))
        if unsettled.isEmpty():
            break
        rank *= 4

    spelled = found
    for place in (1, 2, 3):
        spelled = spelled.join(words.select(F.col("w1").alias(f"w{place}"), F.col("word").alias(f"word{place}")), f"w{place}", "left")
    phrases = spelled.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", "l", "r", "score")
    first = _first_per_language(phrases, limit).join(if_small(totals), "lang")
    return first.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of each language in the ``documents`` table."""
    return mine_phrases(read_table(spark, source_dir, "documents"))

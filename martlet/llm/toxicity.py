"""Toxicity scores from gradient-boosted trees over dense text features.

The features are densities of words from a lexicon of insults, how many of those
stand near a word that addresses the reader, and rates of capitals, exclamation
marks, other punctuation and obfuscated spellings. The lexicon holds common insults,
and words and beginnings of words that are clearly more frequent in texts labelled
toxic; a beginning catches all inflections and compounds of an insult. Isotonic
regression on rows that the trees haven't seen turns their output into probabilities.

Only rows whose id falls outside the held-out quarter are learned from, and of
those at most ``MAX_TRAINING_ROWS``, drawn by hash. Labels, language, source and id
are never inputs of a score. A null or empty text has all features 0 and is scored
like any other. Without labels of both kinds to learn from, every score is the
share of toxic labels, or 0. Other columns are kept, but for one named ``score``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.quality import words_of
from martlet.llm.tables import cut_lineage, read_table

#: Labelled rows that are learned from, at most.
MAX_TRAINING_ROWS = 20_000
#: Common insults in English, German, French and Spanish.
INSULTS = (
    "idiot idiots moron morons stupid dumb fool loser losers pathetic worthless disgusting trash garbage scum clown "
    "imbecile coward freak creep jerk filth vermin dummkopf trottel blödmann abschaum versager dumm connard "
    "crétin imbécile abruti ordure salaud estúpido idiota imbécil basura asqueroso"
).split()
#: What makes a word or beginning part of the lexicon: how many times more frequent it
#: is in toxic texts, and how sure that is, in standard errors.
LEXICON_RATIO = 3.0
LEXICON_CERTAINTY = 4.0
#: From this ratio on, a single hit says much.
STRONG_RATIO = 20.0
#: Letters of the beginnings that are looked at.
BEGINNINGS = (2, 3, 4, 5)
#: Score from which a text is called toxic.
TOXIC_FROM = 0.3

HELD_OUT = 2
CALIBRATION = 3
FEATURES = ("words", "hits", "hit_share", "strong_hits", "strong_share", "hits_addressed", "capitals", "exclamations", "punctuation", "obfuscated")
_ADDRESS = "you your yours yourself ur u du dich dir dein deine sie ihr ihnen tu te toi ton ta tes vous votre tú ti usted ustedes".split()
_REACH = 4


def fold_of(doc_id: Column) -> Column:
    """Which quarter of the ids a document belongs to."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4


def _tokens(text: Column) -> Column:
    """Lower-case words without outer punctuation."""
    return words_of(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}\s@$*'-]+", " "))


def _spellings(word: Column) -> Column:
    """A word and its beginnings, which end in a tilde."""
    return F.array(word, *[F.when(F.length(word) > k, F.concat(F.substring(word, 1, k), F.lit("~"))) for k in BEGINNINGS])


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Words and beginnings that are significantly more frequent in toxic texts, with
    how many times. ``sample`` has ``text`` and ``toxic``."""
    # Copies of one text say nothing more about its words.
    sample = sample.dropDuplicates(["text"])
    spellings = F.array_distinct(F.flatten(F.transform(_tokens(F.col("text")), _spellings)))
    words = sample.select("toxic", F.explode(spellings).alias("word")).where("word IS NOT NULL")
    counts = cut_lineage(words.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")))
    # Shares of all words seen, as longer texts have more of every kind.
    toxic, clean = counts.agg(F.sum("t"), F.sum("c")).first()
    in_toxic, in_clean = F.col("t") + 0.5, F.col("c") + 0.5
    ratio = in_toxic / (toxic or 1) / (in_clean / (clean or 1))
    certainty = F.log(ratio) / F.sqrt(1 / in_toxic + 1 / in_clean)
    rows = counts.select("word", ratio.alias("ratio")).where((certainty > LEXICON_CERTAINTY) & (ratio > LEXICON_RATIO)).collect()
    return {row["word"]: row["ratio"] for row in rows}


def with_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``docs`` with one column per feature, without ``text``."""
    text = F.coalesce("text", F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    strong = [word for word, ratio in lexicon.items() if ratio >= STRONG_RATIO]

    def hit(word: Column) -> Column:
        """2 for a strong hit, 1 for another, else 0."""
        any_of = [F.exists(_spellings(word), lambda w: F.coalesce(w.isin(some), F.lit(False))) for some in (strong, list(lexicon))]
        return F.when(any_of[0], 2).when(any_of[1], 1).otherwise(0)

    def addressed(level: Column, i: Column) -> Column:
        near = F.slice("tokens", F.greatest(i + 1 - _REACH, F.lit(1)), 2 * _REACH + 1)
        return F.when(level > 0, F.arrays_overlap(near, F.lit(_ADDRESS))).otherwise(False)

    words = F.greatest(F.size("tokens"), F.lit(1))
    hits, strong_hits = F.size(F.filter("levels", lambda x: x > 0)), F.size(F.filter("levels", lambda x: x > 1))
    measured = docs.withColumn("tokens", _tokens(F.col("text"))).withColumn("levels", F.transform("tokens", hit)).withColumns(
        {
            "words": F.log1p(F.size("tokens")),
            "hits": hits.cast("double"),
            "hit_share": hits / words,
            "strong_hits": strong_hits.cast("double"),
            "strong_share": strong_hits / words,
            "hits_addressed": F.size(F.filter("levels", addressed)).cast("double"),
            "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) / chars,
            "exclamations": F.regexp_count(text, F.lit("!")) / chars,
            "punctuation": F.regexp_count(text, F.lit(r"\p{Punct}")) / chars,
            "obfuscated": F.regexp_count(text, F.lit(r"\p{L}[@$*!0-9]++\p{L}")) / words,
        }
    )
    return measured.drop("text", "tokens", "levels")


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``score``, a probability, instead of ``text``."""
        others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("text", "score")])
        texts = docs.select(others.alias("others"), "text")
        if self.trees is None:
            return texts.select("others.*", F.lit(self.share).alias("score"))
        calibrated = self.calibration.transform(_raw_scores(self.trees, with_features(texts, self.lexicon)))
        # Calibration makes steps; the trees' own output orders the texts on a step.
        score = 0.999 * F.col("calibrated") + 0.001 * F.col("raw")
        return calibrated.select("others.*", F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)).alias("score"))


def _raw_scores(trees: GBTClassificationModel, features: DataFrame) -> DataFrame:
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="vector").transform(features)
    return trees.transform(vectors).withColumn("raw", vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn lexicon, trees and calibration from labelled documents."""
    usable = labels.where(F.col("toxic").isin(0, 1) & (fold_of(F.col("doc_id")) != HELD_OUT)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    usable = cut_lineage(usable)
    rows = usable.count()
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * max_rows / max(rows, 1))
    # The sample is small by its parameter, so the texts need not be shuffled.
    sample = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))
    seen = {row["toxic"] for row in sample.where(fold_of(F.col("doc_id")) != CALIBRATION).select("toxic").distinct().collect()}
    share = sample.agg(F.avg("toxic")).first()[0] or 0.0
    if len(seen) < 2:
        return ToxicityModel({}, None, None, float(share))
    lexicon = dict.fromkeys(INSULTS, STRONG_RATIO) | learn_lexicon(sample)
    features = cut_lineage(with_features(sample, lexicon).withColumn("label", F.col("toxic").cast("double")))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="vector").transform(features)
    fitting = vectors.where(fold_of(F.col("doc_id")) != CALIBRATION)
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=20, maxDepth=4, stepSize=0.2, seed=5).fit(fitting)
    unseen = _raw_scores(trees, features.where(fold_of(F.col("doc_id")) == CALIBRATION))
    if unseen.isEmpty():
        unseen = _raw_scores(trees, features)
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(unseen)
    return ToxicityModel(lexicon, trees, calibration, float(share))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``documents``."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, source_dir, "labels"))
    return model.score(docs).select(
        "doc_id",
        F.coalesce(fold_of(F.col("doc_id")) == HELD_OUT, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )

"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it left and decides on all of
them. Its result is written as Parquet before the next stage reads it, so a lost
executor costs part of one stage.

A document without an id, or with that of another text, gets one from its text in the
first stage, so from there on every document can be told from others and dropped.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")   # a folder with documents.parquet and benchmark.parquet
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.bpe import round_trip, vocabulary_path
from martlet.llm.decontamination import contaminated_documents
from martlet.llm.ngram_join import ngram_components
from martlet.llm.personal_data import mask_personal_data
from martlet.llm.quality import judge_quality
from martlet.llm.tables import cut_lineage, if_small, read_table, without
from martlet.sources.store import shared_root


#: Words in a shingle when near duplicates are looked for.
SHINGLE_WORDS = 5
#: Jaccard similarity of two documents' shingles from which they are near duplicates.
NEAR_DUPLICATE_PERCENT = 80


def with_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with ids for those without, from 2**62 on and equal for equal texts.

    Where different texts share an id, one of them keeps it and the others get ids
    of their own in the same way.
    """
    digest = F.xxhash64("text")
    texts = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(digest).alias("keeps"), F.max(digest).alias("other"))
    shared = cut_lineage(texts.where("keeps < other").select("doc_id", "keeps"))
    if not shared.isEmpty():
        keeps = if_small(shared.select(F.col("doc_id").alias("shared_id"), "keeps"))
        found = docs.select(F.struct("*").alias("row")).join(keeps, F.col("row.doc_id") == F.col("shared_id"), "left")
        row = F.when(F.xxhash64("row.text") != F.col("keeps"), F.col("row").withField("doc_id", F.lit(None).cast("long")))
        docs = found.select(F.coalesce(row, F.col("row")).alias("row")).select("row.*")
    own = F.shiftrightunsigned(digest, 2) + F.lit(1 << 62)
    return docs.withColumn("doc_id", F.coalesce("doc_id", own))


def keep_natural_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    docs = with_ids(docs)
    return without(docs, judge_quality(docs).where("NOT kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of every group of near duplicates, keep the document with the smallest id,
    and of repeated rows one."""
    components = ngram_components(docs, width=SHINGLE_WORDS, percent=NEAR_DUPLICATE_PERCENT)
    kept = without(docs, components.where("component_id != doc_id"))
    repeated = cut_lineage(components.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    once = kept.join(if_small(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return without(kept, repeated).unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return without(docs, contaminated_documents(docs, read_table(spark, source_dir, "benchmark")))


def mask_people(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every text, with a digest of the text they decode to."""
    coded = round_trip(docs, vocabulary_path())
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality rules", keep_natural_texts),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_people),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    folder = f"{shared_root(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

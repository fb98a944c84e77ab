"""N-gram Jaccard join: which documents share most of their word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold; the join is exact and returns the components that links form.

1. Each document's shingle set is reduced to an id, so exact copies are one set
   from here on.
2. Every set emits keys that it is certain to share with any similar set
   (``overlap_keys``). As these are its rarest shingles, passages that many
   documents share don't bring unrelated ones together. Sets with a common key are
   candidates, and components of candidates bound where links can be.
3. The sets of candidate components go to tasks of bounded size, where signature
   trees find the links (``signature_tree``). A component that is too large for
   one task is split into blocks that share one pivot set. What isn't connected
   to the pivot then meets every block.

Nulls and odd rows: a null, empty or blank text has no shingles and stays alone;
so does a row without ``doc_id`` unless a copy of its text has one. Ties don't
matter, as a component is named by its smallest ``doc_id``. Extra columns are
ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.components import connected_components
from martlet.llm.overlap_keys import overlap_keys
from martlet.llm.shingles import mix, shingle_sets
from martlet.llm.signature_tree import SignatureTree, link_within, new_links, tree_bits
from martlet.llm.tables import cut_lineage, if_small, read_table

#: Most shingles (with an allowance of 500 a set) that one task compares at once.
TASK_SHINGLES = 2_000_000
SET_ALLOWANCE = 500

_LINKS = "a long, b long"


def _set_id(members: np.ndarray) -> int:
    total = members.sum(dtype=np.uint64) + np.uint64(len(members))
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


def shingle_stats(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, n_shingles, set_id)`` per document; documents with equal sets
    have equal ids, and one without shingles has an id of its own."""

    def stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ids = [], []
            for members in shingle_sets(batch.column(1), width):
                counts.append(len(members))
                ids.append(_set_id(members) if len(members) else None)
            yield pa.record_batch(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.int64())],
                names=["doc_id", "n_shingles", "set_id"],
            )

    out = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(stats, "doc_id long, n_shingles long, set_id long")
    alone = F.xxhash64(F.lit("no shingles"), F.coalesce("doc_id", F.monotonically_increasing_id()))
    return out.withColumn("set_id", F.coalesce("set_id", alone))


def candidate_links(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs of set ids that connect all sets with a common key and similar sizes."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owners, seen = [], [], set()
            for members in shingle_sets(batch.column(0), width):
                if len(members) and (own := _set_id(members)) not in seen:
                    seen.add(own)
                    for part in overlap_keys(members, percent):
                        found.append(part)
                        owners.append((own, len(members), part.spare, part.short))
            if found:
                columns = [np.repeat(np.array(c), [len(part.keys) for part in found]) for c in zip(*owners)]
                every = np.concatenate([part.keys for part in found]).view(np.int64)
                yield pa.record_batch([every, *columns], names=["key", "set_id", "size", "spare", "short"])

    rows = docs.select("text").mapInArrow(keys, "key long, set_id long, size long, spare long, short boolean")
    same_key = Window.partitionBy("key")
    shared = rows.select("*", F.count("*").over(same_key).alias("frequency"), (F.min("set_id").over(same_key) != F.max("set_id").over(same_key)).alias("met"))
    # Keys that no other set has are the rarest of all, so the spare ones are among the rest.
    place = F.dense_rank().over(Window.partitionBy("set_id", "short").orderBy(F.desc("frequency"), "key"))
    kept = shared.where("met").withColumn("place", place).where("place > spare")
    by_size = same_key.orderBy("size", "set_id")
    # Whatever lies between two similar sizes is similar to its neighbours.
    pairs = kept.select(F.lag("set_id").over(by_size).alias("a"), F.col("set_id").alias("b"), F.lag("size").over(by_size).alias("smaller"), "size")
    return pairs.where(f"a != b AND 100 * smaller >= {percent} * size").select("a", "b").distinct()


def _with_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The rows of ``wanted`` (doc_id, set_id and more) with their shingle sets,
    as little-endian 64-bit hashes in a binary column ``members``."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    joined = texts.join(if_small(cut_lineage(wanted)), "doc_id")
    others = [c for c in joined.columns if c != "text"]

    def attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), width))
            same = [len(s) > 0 and _set_id(s) == i for s, i in zip(sets, batch.column("set_id").to_pylist())]
            members = pa.array([s.tobytes() for s in sets], pa.binary())
            columns = [batch.column(c) for c in others] + [members]
            yield pa.record_batch(columns, names=[*others, "members"]).filter(pa.array(same))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in joined.schema if f.name != "text")
    return joined.mapInArrow(attach, f"{fields}, members binary")


def _sets_of(frame: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(m, dtype=np.uint64) for m in frame["members"]]


def _links_within(sets: DataFrame, percent: int) -> DataFrame:
    """Links between similar sets of each ``task`` and ``component``."""

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in frame.groupby("component", sort=False):
            if len(group) > 1:
                ids = group["set_id"].to_numpy()
                found += [(ids[i], ids[j]) for i, j in link_within(_sets_of(group), percent)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return sets.groupBy("task").applyInPandas(link, _LINKS)


def _links_across(sets: DataFrame, percent: int) -> DataFrame:
    """Links between the outsiders and the block of each ``task``."""

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        block, outside = frame[~frame["outsider"]], frame[frame["outsider"]]
        found = []
        if len(block) and len(outside):
            left, right = _sets_of(outside), _sets_of(block)
            bits = tree_bits(left + right)
            codes, _ = pd.factorize(pd.concat([outside["label"], block["label"]]))
            ids, others = outside["set_id"].to_numpy(), block["set_id"].to_numpy()
            links = new_links(
                SignatureTree(left, bits), left, SignatureTree(right, bits), right, codes[: len(left)], codes[len(left) :], percent
            )
            found = [(ids[i], others[j]) for i, j in links]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return sets.groupBy("task").applyInPandas(link, _LINKS)


def similar_set_links(docs: DataFrame, stats: DataFrame, width: int, percent: int, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """Links ``(a, b)`` between set ids that connect all similar sets."""
    candidates = connected_components(cut_lineage(candidate_links(docs, width, percent)))
    owners = stats.where("n_shingles > 0").groupBy(F.col("set_id").alias("node")).agg(
        F.min("doc_id").alias("doc_id"), (F.first("n_shingles") + SET_ALLOWANCE).alias("weight")
    )
    members = cut_lineage(
        candidates.join(owners, "node").where("doc_id IS NOT NULL").withColumnRenamed("node", "set_id")
    )
    total = members.agg(F.sum("weight")).first()[0] or 0
    buckets = 1 + 2 * total // task_shingles
    groups = cut_lineage(
        members.groupBy("component").agg(
            F.ceil(F.sum("weight") / task_shingles).alias("blocks"), F.min("set_id").alias("pivot")
        )
    )
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    placed = members.join(groups, "component").select(
        "doc_id", "set_id", "component", "weight", "blocks", "pivot", block.alias("block")
    )
    own_block = F.array(F.when(F.col("blocks") > 1, F.xxhash64("component", "block")).otherwise(F.pmod(F.xxhash64("component"), F.lit(buckets))))
    every_block = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: F.xxhash64(F.col("component"), b))
    tasks = F.when((F.col("set_id") == F.col("pivot")) & (F.col("blocks") > 1), every_block).otherwise(own_block)
    first = placed.select("doc_id", "set_id", "component", F.explode(tasks).alias("task"))
    links = cut_lineage(_links_within(_with_sets(docs, first, width), percent))

    large = placed.where("blocks > 1")
    if large.isEmpty():
        return links
    known = connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("label"))
    large = cut_lineage(large.join(known, "set_id", "left").withColumn("label", F.coalesce("label", "set_id")))
    pivots = large.where("set_id = pivot").select("component", F.col("label").alias("main"))
    outside = cut_lineage(large.join(pivots, "component").where("label != main").drop("main"))
    parts = outside.groupBy("component").agg(F.ceil(F.sum("weight") / task_shingles).alias("parts"))

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    shape = ["doc_id", "set_id", "label", "outsider", "task"]
    task = F.xxhash64("component", "block", "part")
    inner = large.join(parts, "component").withColumn("part", each("parts"))
    outer = outside.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts"))).withColumn("block", each("blocks"))
    pairs = [df.withColumn("outsider", F.lit(flag)).withColumn("task", task).select(shape) for df, flag in ((inner, False), (outer, True))]
    across = _links_across(_with_sets(docs, reduce(DataFrame.unionAll, pairs), width), percent)
    return cut_lineage(links.unionAll(across))


def ngram_components(docs: DataFrame, width: int = 4, percent: int = 85, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    ``component_id`` is the smallest ``doc_id`` that links between documents
    lead to, where 100 * intersection >= ``percent`` * union of their sets of
    ``width``-word shingles.
    """
    stats = cut_lineage(shingle_stats(docs, width))
    links = similar_set_links(docs, stats, width, percent, task_shingles)
    labels = connected_components(links).withColumnRenamed("node", "set_id")
    labelled = cut_lineage(
        stats.join(labels, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("label"))
    )
    names = cut_lineage(labelled.groupBy("label").agg(F.min("doc_id").alias("component_id")))
    return labelled.join(names, "label").select("doc_id", "n_shingles", "component_id")


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return ngram_components(read_table(spark, source_dir, "documents"))

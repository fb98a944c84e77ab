"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf. The leaves of a group (a document's source, say) ascend by
their key, and three neighbours at a time are hashed into their parent until one
node is left, the group's subroot. The subroots, in the order of their groups, are
folded in the same way into the root. A row's proof holds the siblings met on the
way up, so anyone with the row, its proof and the root can tell whether the row was
changed.

The tree is built in aligned blocks of ``BLOCK`` nodes. A block keeps each level as
one string of concatenated digests, in which parents hash substrings of fixed width
and siblings are the substrings on either side of a node. What is left of the blocks
are the nodes of the next, much smaller tree, and so on up to the root. No task holds
more than a block, however large a group is.

Nulls in hashed columns count as ``-``. A null group is a group of its own and comes
first, as does a null key. Rows with equal keys are ordered by their digest, so
repeated rows are leaves of their own. An empty table has no root and gives an empty
result. Columns that aren't named are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.tables import cut_lineage, if_small, read_table

#: Nodes that are hashed into one parent.
FANOUT = 3
#: Levels that a block folds at once.
BLOCK_LEVELS = 5
BLOCK = FANOUT**BLOCK_LEVELS

_DIGEST = 64
_RUN = FANOUT * _DIGEST
_SIBLINGS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the concatenated parts."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row: each value as its length in UTF-8, a colon and its text."""
    texts = [column.cast("string") for column in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold_proof(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(siblings, leaf, lambda node, run: digest(run["before"], node, run["after"]))


def _parents(level: Column) -> Column:
    """The next level of a string of digests."""
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / _RUN).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: digest(F.substring(level, i * _RUN + 1, F.lit(_RUN)))), "")


def _siblings(place: Column, folds: Column) -> Column:
    """The siblings of the node at ``place`` of a block, on each level that is folded."""

    def on_level(k: int) -> Column:
        level, node = F.col(f"level{k}"), F.floor(place / FANOUT**k).cast("int")
        own = node % FANOUT
        run = (node - own) * _DIGEST
        before = F.substring(level, run + 1, own * _DIGEST)
        after = F.substring(level, run + (own + 1) * _DIGEST + 1, (FANOUT - 1 - own) * _DIGEST)
        return F.struct(before.alias("before"), after.alias("after"))

    return F.slice(F.array(*[on_level(k) for k in range(BLOCK_LEVELS)]), F.lit(1), folds)


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``tree``, ``key``, ``node`` and more) with their ``position`` in
    their tree and its ``size``.

    Rows are range-partitioned by tree and key, so a large tree spreads over many
    tasks. Within a partition they are counted as they come; what precedes a
    partition is a sum over one row for each tree and partition.
    """
    ordered = leaves.repartitionByRange("tree", "key", "node").sortWithinPartitions("tree", "key", "node")
    placed = cut_lineage(ordered.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)))
    spans = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    spans = cut_lineage(
        spans.select(
            F.col("tree").alias("span_tree"),
            F.col("part").alias("span_part"),
            (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
            F.sum("rows").over(tree).alias("size"),
        )
    )
    same = F.col("tree").eqNullSafe(F.col("span_tree")) & (F.col("part") == F.col("span_part"))
    joined = placed.join(if_small(spans), same)
    return joined.select(*leaves.columns, (F.col("at") + F.col("shift")).alias("position"), "size")


def _folded(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of each tree, first of its leaves, then of what is left of those blocks
    and so on, until every tree has a single block.

    ``nodes`` has ``tree``, ``size``, ``position``, ``node`` and ``carried``. A block's
    last level is one digest, the column ``top``.
    """
    folds = sum(((F.col("size") > FANOUT**k).cast("int") for k in range(BLOCK_LEVELS)), F.lit(0))
    largest = nodes.agg(F.max("size")).first()[0] or 0
    stages: list[DataFrame] = []
    while True:
        members = F.sort_array(F.collect_list(F.struct("position", "node", "carried")))
        blocks = nodes.groupBy("tree", "size", F.floor(F.col("position") / BLOCK).alias("block")).agg(members.alias("members"))
        blocks = blocks.withColumn("folds", folds).withColumn("level0", F.array_join("members.node", ""))
        for k in range(BLOCK_LEVELS):
            level = F.col(f"level{k}")
            blocks = blocks.withColumn(f"level{k + 1}", F.when(F.col("folds") > k, _parents(level)).otherwise(level))
        stages.append(cut_lineage(blocks.withColumnRenamed(f"level{BLOCK_LEVELS}", "top")))
        if largest <= BLOCK:
            return stages
        largest = -(-largest // BLOCK)
        nodes = stages[-1].select(
            "tree",
            F.ceil(F.col("size") / BLOCK).alias("size"),
            F.col("block").alias("position"),
            F.col("top").alias("node"),
            F.lit(None).cast("string").alias("carried"),
        )


def _unfolded(stages: list[DataFrame], above: DataFrame) -> DataFrame:
    """``(tree, carried, node, siblings, ...)`` for each leaf of ``stages``. ``above``
    has the siblings beyond each tree's top, and more columns to hand down."""
    handed = [c for c in above.columns if c not in ("tree", "siblings")]
    found = above.select("*", F.lit(0).cast("long").alias("position"))
    for blocks in reversed(stages):
        outer = found.select(F.col("tree").alias("outer"), F.col("position").alias("head"), F.col("siblings").alias("above"), *handed)
        same = F.col("tree").eqNullSafe(F.col("outer")) & (F.col("block") == F.col("head"))
        each = blocks.join(outer, same).select("*", F.posexplode("members").alias("place", "member"))
        siblings = F.concat(_siblings(F.col("place"), F.col("folds")), "above")
        found = each.select("tree", "member.*", siblings.alias("siblings"), *handed)
    return found.drop("position")


def merkle_manifest(rows: DataFrame, group: Column, key: Column, leaf: Column, carried: Sequence[str]) -> DataFrame:
    """``(carried..., leaf, subroot, root, siblings)`` for every row.

    ``group`` and ``key`` say which tree a row belongs to and where; ``leaf`` is its
    digest, and ``carried`` names the columns to keep. ``siblings`` is the proof: for
    each level up to the root, the digests before and after the row's own node.
    """
    leaves = rows.select(group.alias("tree"), key.alias("key"), leaf.alias("node"), F.struct(*carried).alias("carried"))
    trees = _folded(_numbered(leaves))
    subroots = trees[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("key"), F.col("top").alias("node"), F.struct("tree").alias("carried"))
    whole = _folded(_numbered(subroots))
    roots = whole[-1].select("tree", F.array().cast(_SIBLINGS).alias("siblings"), F.col("top").alias("root"))
    tops = _unfolded(whole, roots).select("carried.tree", F.col("node").alias("subroot"), "root", "siblings")
    return _unfolded(trees, tops).select("carried.*", F.col("node").alias("leaf"), "subroot", "root", "siblings")


def document_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The manifest of the ``documents`` table, and how it notices lost line breaks.

    ``folded_root`` is what a row's proof leads to when half of the rows, chosen by a
    checksum of their id, have lost the line breaks in their text; ``verified`` tells
    whether that is still the root.
    """
    docs = read_table(spark, source_dir, "documents")
    names = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    lost = [F.replace("text", F.lit("\n"), F.lit("")) if name == "text" else F.col(name) for name in names]
    leaves = docs.select("doc_id", "source", leaf_digest([F.col(n) for n in names]).alias("own"), F.when(altered, leaf_digest(lost)).alias("found"))
    proofs = merkle_manifest(leaves, F.col("source"), F.col("doc_id"), F.col("own"), ["doc_id", "found"])
    folded = fold_proof(F.coalesce("found", "leaf"), F.col("siblings"))
    listed = F.array_join(F.transform("siblings", lambda run: F.concat(run["before"], run["after"])), "")
    return proofs.select("doc_id", "leaf", "subroot", "root", digest(listed).alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )

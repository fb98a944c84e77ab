"""URL filter: explicit rules first, then verdicts learned for path templates.

Pages that a rule settles serve as labels for the rest. Per host, the paths form
a tree of segments. Segments with a digit are variable and become ``#``. Level by
level, as deep as labels are mixed, a branch whose share of blocked pages can't be told from that of its
siblings is merged with them into the wildcard ``*``, so a host ends up with few
templates. A branch without labels isn't merged with labelled ones, as nothing
tells that it is like them. A template is rejected when its share of blocked
labels, smoothed towards one half, is high; one without enough evidence is allowed.

A null URL, or one without ``://``, has an empty host and path. Pages are only
counted by host and typed path before anything is joined, so a host that has a
third of all pages sends few rows.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.tables import cut_lineage, read_table

ALLOW, BLOCK = "allow", "block"

#: Rules as (verdict, host followed by the start of the path).
DEFAULT_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)

#: Branches within this many standard errors of their siblings' share are merged.
MERGE_ERRORS = 2.0
#: Labels, half of them blocked, that are added to each template's own.
SMOOTHING = 10.0
#: Smoothed share of blocked labels from which a template is rejected.
REJECT_FROM = 0.9


def url_host(url: Column) -> Column:
    """Host of a URL with A-Z lower-cased, or empty."""
    host = F.regexp_extract(_address(url), "^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Path of a URL without query and fragment, or empty."""
    return F.regexp_extract(_address(url), "^[^/?#]*([^?#]*)", 1)


def _address(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits as a struct of ``rule`` and ``verdict``, or null.

    A rule fits its host and every subdomain of it, if the path starts with the
    rule's path. Of equally long rules, the first given wins.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, rest = rule.partition("/")
        own = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(own & path.startswith(slash + rest), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def typed_segments(path: Column) -> Column:
    """The path segments, with those that hold a digit as ``#``, which no path has. An
    asterisk is escaped, to differ from the wildcards."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(segments, lambda s: F.when(s.rlike("[0-9]"), "#").otherwise(F.replace(s, F.lit("*"), F.lit("%2A"))))


def path_templates(labelled: DataFrame) -> DataFrame:
    """The template of each host and typed path, with its labels.

    ``labelled`` has ``host``, ``segments``, and ``blocked``: 1 or 0, or null
    where unknown. Returns ``host``, ``segments``, ``template``, ``labels`` and
    ``blocked``, the last two summed over the template.

    A template is settled at the level where its labels agree, or are missing: what
    lies below shares its verdict and ends in ``**``. Only the others go on to the
    next level, so the passes end with the deepest branch of mixed labels.
    """
    sums = [F.sum("labels").alias("labels"), F.sum("blocked").alias("blocked")]
    open_nodes = labelled.groupBy("host", "segments").agg(F.count("blocked").alias("labels"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked"))
    open_nodes = cut_lineage(open_nodes.withColumn("template", F.array().cast("array<string>")))
    settled, level = [], 0
    while not open_nodes.isEmpty():
        nodes = open_nodes.withColumn("segment", F.get("segments", F.lit(level)))
        branches = nodes.where("segment IS NOT NULL").groupBy("host", "template", "segment").agg(*sums)
        siblings = branches.groupBy("host", "template").agg(F.sum("labels").alias("all_labels"), F.sum("blocked").alias("all_blocked"))
        share = F.col("all_blocked") / F.greatest("all_labels", F.lit(1))
        apart = F.abs(F.col("blocked") - share * F.col("labels"))
        distinct = apart > MERGE_ERRORS * F.sqrt(F.greatest(share * (1 - share), F.lit(0)) * F.col("labels")) + 1e-9
        unknown = (F.col("labels") == 0) & (F.col("all_labels") > 0)
        kept = cut_lineage(branches.join(siblings, ["host", "template"]).where(distinct | unknown).select("host", "template", "segment", F.lit(True).alias("own")))
        named = F.when(F.col("segment").isNull(), F.array().cast("array<string>")).otherwise(F.array(F.when(F.col("own"), F.col("segment")).otherwise("*")))
        grown = nodes.join(kept, ["host", "template", "segment"], "left").withColumn("template", F.concat("template", named))
        grown = cut_lineage(grown.select("host", "segments", "labels", "blocked", "template", (F.size("segments") > level + 1).alias("deeper")))
        totals = grown.groupBy("host", "template").agg(F.sum("labels").alias("all_labels"), F.sum("blocked").alias("all_blocked"))
        mixed = (F.col("all_blocked") > 0) & (F.col("all_blocked") < F.col("all_labels"))
        judged = cut_lineage(grown.join(totals, ["host", "template"]).withColumn("go_on", mixed & F.col("deeper")))
        rest = F.when(F.col("deeper"), F.array(F.lit("**"))).otherwise(F.array().cast("array<string>"))
        settled.append(judged.where("NOT go_on").select("host", "segments", "labels", "blocked", F.concat("template", rest).alias("template")))
        open_nodes = judged.where("go_on").select("host", "segments", "labels", "blocked", "template")
        level += 1
    nodes = reduce(DataFrame.unionAll, settled) if settled else open_nodes.select("host", "segments", "labels", "blocked", "template")
    templates = nodes.groupBy("host", "template").agg(*sums)
    return cut_lineage(nodes.select("host", "segments", "template").join(templates, ["host", "template"]))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = DEFAULT_RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, template, purity)`` per page.

    ``template`` and ``purity`` (smoothed share of blocked labels) are set where
    no rule fits. A repeated row is judged, and returned, as often as it occurs.
    """
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    parsed = parsed.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("segments", typed_segments(F.col("path")))
    ruled, open_pages = parsed.where("fit IS NOT NULL"), parsed.where("fit IS NULL")

    labelled = parsed.select("host", "segments", (F.col("fit.verdict") == BLOCK).cast("int").alias("blocked"))
    purity = (F.col("blocked") + SMOOTHING / 2) / (F.col("labels") + SMOOTHING)
    learned = path_templates(labelled).select(
        "host", "segments", F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), purity.alias("purity")
    )
    judged = open_pages.join(learned, ["host", "segments"], "left").select(
        "page_id",
        "host",
        "path",
        F.lit(None).cast("string").alias("rule"),
        F.when(F.col("purity") >= REJECT_FROM, BLOCK).otherwise(ALLOW).alias("verdict"),
        "template",
        "purity",
    )
    settled = ruled.select("page_id", "host", "path", "fit.rule", "fit.verdict", F.lit(None).cast("string").alias("template"), F.lit(None).cast("double").alias("purity"))
    return settled.unionByName(judged)


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """A verdict for every URL of the ``pages`` table."""
    return judge_urls(read_table(spark, source_dir, "pages"))

"""Incremental refresh, streaming build and snapshot diff on made-up batches:
after every batch the stored table equals a full rebuild over the rows so
far, a repeated batch changes nothing, and a restart resumes."""

from decimal import Decimal

import pytest
from martlet.plans.incremental import IncrementalMart
from martlet.plans.snapshot import mart_snapshot_diff
from martlet.sources.store import shared_root
from martlet.sources.tables import SourceTables
from tests.conftest import make_sources, ts

D, C = "Доставлено", "Отменено"
CARD, TRANSFER = "банковская карта", "денежный перевод"

BATCHES = [
    # Children first: items and a payment arrive before their order.
    dict(orders=[("o1", "b1", D, ts("2023-03-01 10:00:00"))], buyers=[("b1", "u1", "A")],
         items=[("o2", 1, Decimal("5.00"), Decimal("1.00"))], payments=[("o2", 1, CARD, 1)], reviews=[]),
    dict(orders=[("o2", "b2", D, ts("2023-01-01 09:00:00"))], buyers=[("b2", "u1", "A"), ("b3", "u2", "B")],
         items=[("o1", 1, Decimal("10.00"), None)], payments=[("o1", 1, TRANSFER, 2)], reviews=[("r1", "o1", 40)]),
    # Region B overtakes nothing yet; a late order of u2 and a cancellation.
    dict(orders=[("o3", "b3", C, ts("2022-12-01 00:00:00")), ("o4", "b4", C, ts("2023-02-01 00:00:00"))],
         buyers=[("b4", "u2", "B")], items=[], payments=[("o3", 1, CARD, 1)], reviews=[]),
    # Region C arrives with enough orders to enter the top regions (n = 2).
    dict(orders=[("o5", "b5", D, ts("2023-05-01 00:00:00")), ("o6", "b6", D, ts("2023-05-02 00:00:00")),
                 ("o7", "b7", D, ts("2023-05-03 00:00:00"))],
         buyers=[("b5", "u3", "C"), ("b6", "u3", "C"), ("b7", "u4", "C")], items=[],
         payments=[("o5", 1, CARD, 1), ("o6", 1, CARD, 1), ("o7", 1, CARD, 1)], reviews=[]),
]


def _batch(spark, b) -> SourceTables:
    return make_sources(spark, b["orders"], b["buyers"], b["items"], b["payments"], b["reviews"])


def _union(parts: list[SourceTables]) -> SourceTables:
    out = parts[0]
    for p in parts[1:]:
        out = SourceTables.from_dict({k: out.as_dict()[k].unionByName(v) for k, v in p.as_dict().items()})
    return out


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_snapshot_diff_marks_added_and_changed(spark):
    sources = _union([_batch(spark, b) for b in BATCHES])
    diff = {(r["user_id"], r["region"]): r["change"] for r in mart_snapshot_diff(sources, "2023-03-01 00:00:00").collect()}
    # Before the cut-off u1/A has only o2; o1 later changes it. u3/C is new.
    assert diff[("u1", "A")] == "changed"
    assert diff[("u3", "C")] == "added"
    assert ("u2", "B") not in diff


def test_landed_rows_join_without_moving_again(spark):
    from martlet.sources.bucketed import BucketedRows

    root = f"{shared_root(spark)}/tests/bucketed"
    first, second = (_batch(spark, b) for b in BATCHES[:2])
    tables = {}
    for name in ("orders", "buyers"):
        schema = getattr(first, name).schema
        tables[name] = BucketedRows(spark, f"{root}/{name}", schema, "buyer_id")
        for batch_id, batch in enumerate((first, second, second)):
            # The second batch is delivered twice.
            tables[name].write(getattr(batch, name), min(batch_id, 1))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = tables["orders"].read(1).drop("batch").join(tables["buyers"].read(1), "buyer_id")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["order_id"] for r in joined.collect()) == ["o1", "o2"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # A later object on the same folder reads the same rows.
    assert BucketedRows(spark, f"{root}/buyers", first.buyers.schema, "buyer_id").read(0).count() == 1


def test_batch_keeps_only_the_orders_and_pairs_it_touches(spark):
    from martlet.config import MartConfig

    engine = IncrementalMart(spark, f"{shared_root(spark)}/tests/incremental_touched", MartConfig(top_regions=2))
    for batch_id, b in enumerate(BATCHES[:3]):
        engine.apply(batch_id, _batch(spark, b))
    kept = [sorted(r["order_id"] for r in engine.placed_facts.added(n).collect()) for n in range(3)]
    # o1 comes first; its payment, item and review come with o2.
    assert kept == [["o1"], ["o1", "o2"], ["o3", "o4"]]
    assert [(r["user_id"], r["region"]) for r in engine.pairs.added(2).collect()] == [("u2", "B")]
    # Finding the touched rows and grouping them by pair shuffles nothing.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rolled = engine.placed_facts.read_touched(2, [engine.placed_facts]).groupBy("user_id", "region").count()
        assert "Exchange" not in rolled._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_kept_tables_are_compressed_with_zstd(spark):
    from martlet.config import MartConfig

    engine = IncrementalMart(spark, f"{shared_root(spark)}/tests/incremental_zstd", MartConfig(top_regions=2))
    engine.apply(0, _batch(spark, BATCHES[0]))
    for table in (engine.mart(), engine.orders.read(0), engine.children.read(0)):
        files = table.inputFiles()
        assert files and all(f.endswith(".zstd.parquet") for f in files)

"""Streaming jobs on small made-up files: final results equal the batch
results, late rows count, and a restarted query resumes from its checkpoint
without counting anything twice."""

import datetime as dt
from martlet.sources.store import shared_root
from martlet.streaming.counts import start_daily_status_counts
from martlet.streaming.mart import run_available
from tests.conftest import make_sources, ts

D, C = "Доставлено", "Отменено"


def _write_chunks(spark, root, chunks):
    """Write each chunk of rows per table as its own file, in order."""
    folders = {}
    for chunk in chunks:
        for table, df in chunk.as_dict().items():
            folders[table] = f"{root}/{table}"
            df.coalesce(1).write.mode("append").parquet(folders[table])
    return folders


def _chunks(spark):
    first = make_sources(
        spark,
        [("o1", "b1", D, ts("2023-03-01 10:00:00")), ("o2", "b2", C, ts("2023-03-02 10:00:00"))],
        [("b1", "u1", "A")],
        [("o1", 1, None, None)],
        [("o1", 1, "банковская карта", 1), ("o9", 1, "промокод", 1)],
        [("r1", "o1", 5)],
    )
    # A late order (purchased weeks before the others) and its buyer records.
    second = make_sources(
        spark,
        [("o3", "b3", C, ts("2023-01-15 08:00:00")), ("o9", "b9", D, ts("2023-03-05 00:00:00"))],
        [("b2", "u1", "A"), ("b3", "u2", None), ("b9", "u3", "B")],
        [],
        [("o2", 1, "денежный перевод", 1), ("o3", 1, "банковская карта", 1)],
        [],
    )
    return [first, second]


def _whole(spark, chunks):
    out = chunks[0]
    for c in chunks[1:]:
        out = out.__class__.from_dict({k: out.as_dict()[k].unionByName(v) for k, v in c.as_dict().items()})
    return out


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_count_streams_resume_after_a_stop(spark):
    root = f"{shared_root(spark)}/tests/stream_resume"
    chunks = _chunks(spark)
    folders = _write_chunks(spark, f"{root}/input", chunks[:1])
    query, sink = start_daily_status_counts(spark, folders["shop_orders"], f"{root}/daily")
    run_available(query)
    _write_chunks(spark, f"{root}/input", chunks[1:])
    query, sink = start_daily_status_counts(spark, folders["shop_orders"], f"{root}/daily")
    run_available(query)
    # Running again with nothing new changes nothing.
    query, sink = start_daily_status_counts(spark, folders["shop_orders"], f"{root}/daily")
    run_available(query)
    got = {(r["purchase_date"], r["order_status"]): r["orders"] for r in sink.read().collect()}
    assert got == {
        (dt.date(2023, 3, 1), D): 1,
        (dt.date(2023, 3, 2), C): 1,
        (dt.date(2023, 1, 15), C): 1,
        (dt.date(2023, 3, 5), D): 1,
    }


def test_streaming_order_facts_follow_late_rows(spark):
    from martlet.operators import orders as order_ops
    from martlet.streaming.order_facts import start_order_facts

    root = f"{shared_root(spark)}/tests/stream_order_facts"
    chunks = _chunks(spark)
    # A late payment with a lower number and a late review for o1 arrive last.
    late = make_sources(spark, [], [], [], [("o1", 0, "денежный перевод", 4)], [("r9", "o1", 30)])
    folders = _write_chunks(spark, f"{root}/input", [*chunks, late])
    query, sink = start_order_facts(spark, folders, f"{root}/job")
    run_available(query)
    whole = _whole(spark, [*chunks, late])
    expected = order_ops.order_facts(whole)
    assert _rows(sink.read().select(*expected.columns)) == _rows(expected)
    o1 = [r for r in sink.read().collect() if r["order_id"] == "o1"][0]
    assert o1["first_payment_type"] == "денежный перевод"
    assert o1["used_installments_in_order"] == 1
    assert o1["avg_review_score"] == 4.0


def test_order_facts_take_several_files_at_once(spark):
    from martlet.operators import orders as order_ops
    from martlet.streaming.order_facts import start_order_facts

    root = f"{shared_root(spark)}/tests/stream_facts_files"
    chunks = _chunks(spark)
    folders = _write_chunks(spark, f"{root}/input", chunks)
    query, sink = start_order_facts(spark, folders, f"{root}/job", max_files_per_trigger=2)
    run_available(query)
    expected = order_ops.order_facts(_whole(spark, chunks))
    assert _rows(sink.read().select(*expected.columns)) == _rows(expected)
    assert sink.table.committed_versions() == [0]


def test_daily_counts_take_several_files_at_once(spark):
    root = f"{shared_root(spark)}/tests/stream_daily_files"
    folders = _write_chunks(spark, f"{root}/input", _chunks(spark))
    query, sink = start_daily_status_counts(spark, folders["shop_orders"], f"{root}/daily", max_files_per_trigger=2)
    run_available(query)
    assert sum(r["orders"] for r in sink.read().collect()) == 4
    assert sink.table.committed_versions() == [0]

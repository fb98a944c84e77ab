"""The feature table maintained from the five tables read as streams.

Each micro-batch is handed to :class:`IncrementalMart`, which lands the rows,
recomputes what they touch and merges the result into the stored feature
table. Spark's checkpoint tracks the files read; the feature table's commit
ledger, keyed by the micro-batch number, makes the sink exactly-once: a
micro-batch that Spark repeats after a failure is skipped if it was applied,
and otherwise applied from the previous committed state. No row is dropped
as late: there is no watermark, and a late order simply touches its pair.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martlet.config import MartConfig
from martlet.plans.incremental import IncrementalMart
from martlet.sources.versioned import VersionedTable
from martlet.streaming.sources import envelope_stream, split_envelope

ReportFn = Callable[[DataFrame], DataFrame]


class StreamingMart:
    """A streaming feature-table build under ``root``.

    ``root`` holds the state, the stored table and the stream checkpoint, so
    they always move together. ``reports`` names reports over the feature
    table that are refreshed and stored after every micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        config: MartConfig = MartConfig(),
        reports: dict[str, ReportFn] | None = None,
        keep_order_facts: bool = False,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.engine = IncrementalMart(spark, f"{self.root}/mart", config, keep_order_facts)
        self.reports = reports or {}
        self.report_tables = {name: VersionedTable(spark, f"{self.root}/reports/{name}") for name in self.reports}

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            self.engine.apply(batch_id, split_envelope(batch))
        finally:
            batch.unpersist()
        mart = self.engine.mart()
        for name, report in self.reports.items():
            table = self.report_tables[name]
            if table.latest_version() != batch_id:
                table.commit(report(mart), batch_id)

    def start(self, inputs: dict[str, str], max_files_per_trigger: int = 1, trigger: dict | None = None) -> StreamingQuery:
        """Start reading the tables in ``inputs`` (table -> folder of files)."""
        writer = (
            envelope_stream(self.spark, inputs, max_files_per_trigger)
            .writeStream.foreachBatch(self._apply)
            .option("checkpointLocation", self.checkpoint)
            .queryName(f"martlet_mart_{abs(hash(self.root)) % 10**8}")
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()

    def mart(self) -> DataFrame:
        return self.engine.mart()

    def report(self, name: str) -> DataFrame:
        current = self.report_tables[name].read()
        if current is None:
            return self.reports[name](self.engine.mart())
        return current


def run_available(query: StreamingQuery) -> None:
    """Process everything available now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()

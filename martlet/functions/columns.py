"""Column expressions used across the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from martlet.config import Labels

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_label(c: ColumnOrName, label: str) -> Column:
    """Exact, case- and space-sensitive label test; null stays null."""
    return _col(c) == F.lit(label)


def is_closed(status: ColumnOrName, labels: Labels) -> Column:
    """Delivered or cancelled, compared exactly."""
    return _col(status).isin(*labels.closed)


def repaired_score(score: ColumnOrName, max_score: int = 5, divisor: int = 10) -> Column:
    """Scores above ``max_score`` were entered on a ten-times scale.

    They are repaired by integer division that truncates, so 45 gives 4 and
    7 gives 0. Scores up to ``max_score`` and nulls pass through. Long result.
    """
    s = _col(score).cast("long")
    quotient = (s - s % F.lit(divisor)) / F.lit(divisor)
    return F.when(s > F.lit(max_score), quotient.cast("long")).otherwise(s)


def band_label(
    total_orders: ColumnOrName,
    upper_bounds: Sequence[int],
    labels: Sequence[str],
) -> Column:
    """Order-count band: the first band whose upper bound holds the count.

    The lowest band also takes 0 and null, as the band test falls through to it.
    """
    if len(labels) != len(upper_bounds) + 1:
        raise ValueError("need one more label than upper bounds")
    n = _col(total_orders)
    expr = None
    # Test from the largest band down, so each test is a single comparison.
    for lower, label in zip(reversed(upper_bounds), reversed(labels[1:])):
        cond = n > F.lit(lower)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[0])) if expr is not None else F.lit(labels[0])


def exact_half_away_div(numerator: Column, denominator: Column) -> Column:
    """Integer quotient of two whole numbers, rounded half away from zero.

    ``numerator`` is a whole-valued decimal (or integer) and ``denominator`` a
    positive count. The computation uses only exact integer-valued decimal
    arithmetic, so it cannot drift however large the group is.
    """
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(20,0)")
    doubled = F.abs(num) * F.lit(2) + den
    divisor = den * F.lit(2)
    quotient = ((doubled - doubled % divisor) / divisor).cast("decimal(38,0)")
    return F.when(num < 0, -quotient).otherwise(quotient)


def rounded_mean_cents(total: Column, count: Column) -> Column:
    """Exact mean of money values rounded half away from zero to cents.

    ``total`` is the exact decimal sum and ``count`` the number of summed
    values; null when the count is 0.
    """
    cents = (total * F.lit(100)).cast("decimal(38,0)")
    mean_cents = exact_half_away_div(cents, count)
    return F.when(count > 0, (mean_cents / F.lit(100)).cast("decimal(18,2)"))


def interval_micros(interval: ColumnOrName) -> Column:
    """A day-time interval as a whole number of microseconds (long)."""
    seconds = _col(interval).cast("interval second").cast("decimal(24,6)")
    return (seconds * F.lit(1_000_000)).cast("long")


def interval_from_micros(micros: Column) -> Column:
    """A number of microseconds as a day-to-second interval."""
    seconds = (micros.cast("decimal(24,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def year_range(ts: ColumnOrName, year: int) -> Column:
    """``ts`` in the given calendar year, written as a range so that the
    filter reaches the Parquet scan."""
    start = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    c = _col(ts)
    return (c >= start) & (c < end)


def global_row_number(df, *order: Column, name: str = "rank"):
    """Number the rows of ``df`` 1, 2, ... in the given order, without
    passing them through one task.

    The rows are range-sorted across partitions; each partition's row count
    (one row per partition) gives its starting offset, and each row adds its
    position inside its partition.
    """
    sorted_rows = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_id"),
    )
    # Ids are (partition index << 33) + position, so the position within a
    # partition is the id minus the partition's smallest id.
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    from pyspark.sql import Window

    offsets = sizes.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    numbered = sorted_rows.join(F.broadcast(offsets), "_part")
    rank = F.coalesce(F.col("_before"), F.lit(0)) + (F.col("_id") - F.col("_first")) + 1
    return numbered.select(*df.columns, rank.cast("int").alias(name))

"""Recent slices and top-k reports, each with a total order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatline.functions.columns import event_date


@dataclass(frozen=True)
class SliceBounds:
    """Dates that bound the newest-n slice of a table.

    ``cutoff`` is the date of the n-th newest row (the table's first date
    when it has fewer rows): the slice's earliest, partial date. ``last`` is
    the newest date. ``pruned`` tells whether older dates can be skipped.
    """

    cutoff: object
    last: object
    pruned: bool

    @property
    def last_observed(self):
        """The trend's last observed date, None when the axis is empty."""
        if self.last is None or self.cutoff is None or self.last <= self.cutoff:
            return None
        return self.last


def slice_bounds(events: DataFrame, n: int, ts: str = "incident_datetime") -> SliceBounds:
    """Compute ``SliceBounds`` from a count per date (one column is read).

    With the cutoff known, the full-width scan that follows can skip every
    row group older than it.
    """
    return bounds_of_daily(events.groupBy(event_date(ts).alias("event_date")).agg(F.count(F.lit(1)).alias("n")), n)


def bounds_of_daily(daily: DataFrame, n: int) -> SliceBounds:
    """``SliceBounds`` from counts ``n`` by ``event_date``; a date may have several rows."""
    daily = daily.groupBy(F.col("event_date").alias("d")).agg(F.sum("n").alias("c"))
    running = F.sum("c").over(Window.orderBy(F.col("d").desc()).rowsBetween(Window.unboundedPreceding, 0))
    row = daily.withColumn("cum", running).agg(
        F.max(F.when(F.col("cum") >= n, F.col("d"))).alias("cut"),
        F.min("d").alias("first"),
        F.max("d").alias("last"),
    ).first()
    if row is None:
        return SliceBounds(None, None, False)
    if row["cut"] is None:
        return SliceBounds(row["first"], row["last"], False)
    return SliceBounds(row["cut"], row["last"], True)


def latest_n(events: DataFrame, n: int, ts: str = "incident_datetime", key: str = "row_id", bounds: SliceBounds | None = None) -> DataFrame:
    """The newest ``n`` rows by ``ts`` then ``key`` (both descending), with ``rank``.

    The date cutoff prunes the scan; the ordered limit keeps at most ``n``
    rows per partition before the final merge, so no task ever holds more
    than the requested slice. The slice is persisted (it is bounded by
    ``n``), so the several dashboard series built on it scan the table once.
    ``bounds`` saves the count per date where the caller already has them.
    """
    if n <= 0:
        return events.limit(0).withColumn("rank", F.lit(None).cast("bigint"))
    bounds = bounds or slice_bounds(events, n, ts)
    candidates = events
    if bounds.pruned:
        candidates = events.where(F.col(ts) >= F.lit(bounds.cutoff).cast("timestamp_ntz"))
    order = [F.col(ts).desc(), F.col(key).desc()]
    top = candidates.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return top.withColumn("rank", rank).select("rank", *events.columns).persist()


def top_k_counts(counts: DataFrame, key: str, k: int, value: str = "n") -> DataFrame:
    """The ``k`` keys with the largest counts, ties by key ascending, with ``rank``."""
    order = [F.col(value).desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return top.withColumn("rank", rank).select("rank", key, value)

"""Count series: daily and weekly counts, gap filling, rolling means.

Every function counts rows first (a partial plus final hash aggregation, so a
hot district or day is combined map-side before the shuffle) and only then
works on the much smaller series. Windows without a partition key are used
only on series with one row per date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.functions.columns import event_date, week_end
from beatline.operators.clean import is_complete

TS = "incident_datetime"
DISTRICT = "police_district"


def daily_totals(events: DataFrame, ts: str = TS) -> DataFrame:
    """One row per event date that has rows: ``event_date, n``."""
    return events.groupBy(event_date(ts).alias("event_date")).agg(F.count(F.lit(1)).alias("n"))


def day_cells(events: DataFrame, ts: str = TS) -> DataFrame:
    """Records per date, district and completeness: ``event_date, police_district, complete, n``.

    The dates of the recent slice, daily totals and training rows all follow
    from these cells, so the records are scanned once. They are persisted:
    the calendar and the districts bound them, whatever the number of records.
    """
    keys = [event_date(ts).alias("event_date"), F.col(DISTRICT), is_complete().alias("complete")]
    return events.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).persist()


def daily_counts_by_group(events: DataFrame, group: str = DISTRICT, ts: str = TS) -> DataFrame:
    """Sparse counts per (event_date, group); rows with a NULL group are left out."""
    return (
        events.where(F.col(group).isNotNull())
        .groupBy(event_date(ts).alias("event_date"), F.col(group))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def category_counts(events: DataFrame, category: str = "incident_category") -> DataFrame:
    """Rows per non-NULL category, compared exactly as stored."""
    return (
        events.where(F.col(category).isNotNull())
        .groupBy(category)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def drop_first_day(daily: DataFrame, date_col: str = "event_date") -> DataFrame:
    """Drop the earliest date, which a row limit leaves partial."""
    first = F.min(date_col).over(Window.partitionBy())
    return daily.withColumn("_first", first).where(F.col(date_col) > F.col("_first")).drop("_first")


def rolling_mean(
    daily: DataFrame, window: int = 5, value: str = "n", date_col: str = "event_date", by: list[str] | None = None
) -> DataFrame:
    """Add ``rolling_mean`` (trailing mean over ``window`` rows, NULL until the
    window is full) and ``moving_avg`` (the same, the first rows taking the
    first full window's value). Rows, not calendar days, make the frame;
    ``by`` computes one independent series per key.
    """
    order = Window.partitionBy(*(by or [])).orderBy(date_col)
    trailing = order.rowsBetween(-(window - 1), 0)
    ahead = order.rowsBetween(0, window - 1)
    full = F.count(F.col(value)).over(trailing) == window
    rm = F.when(full, F.avg(F.col(value).cast("double")).over(trailing))
    out = daily.withColumn("rolling_mean", rm)
    return out.withColumn(
        "moving_avg",
        F.coalesce(F.col("rolling_mean"), F.first("rolling_mean", ignorenulls=True).over(ahead)),
    )


def extend_horizon(
    series: DataFrame, horizon: int = 2, date_col: str = "event_date", by: list[str] | None = None
) -> DataFrame:
    """Append the ``horizon`` dates after the last one (per ``by`` key), other columns NULL.

    The last row of each series is exploded into itself plus the new dates,
    so the input is computed once.
    """
    if horizon <= 0:
        return series
    keys = by or []
    marked = series.withColumn("_last", F.max(date_col).over(Window.partitionBy(*keys)))
    offsets = F.when(F.col(date_col) == F.col("_last"), F.sequence(F.lit(0), F.lit(horizon))).otherwise(
        F.array(F.lit(0))
    )
    exploded = marked.withColumn("_off", F.explode(offsets))
    kept = set(keys) | {date_col}
    cols = []
    for name in series.columns:
        if name == date_col:
            cols.append(F.date_add(F.col(date_col), F.col("_off")).alias(date_col))
        elif name in kept:
            cols.append(F.col(name))
        else:
            cols.append(F.when(F.col("_off") == 0, F.col(name)).alias(name))
    return exploded.select(*cols)


def gap_fill(counts: DataFrame, group: str | list[str], period: str, step_days: int = 1) -> DataFrame:
    """Give each group every period from its own first to its own last one, n = 0 where absent.

    Each row is exploded into its own period and the empty ones up to the
    group's next row: the counts are computed once, with no self-join.
    """
    keys = [group] if isinstance(group, str) else list(group)
    following = F.lead(period).over(Window.partitionBy(*keys).orderBy(period))
    counts = counts.withColumn("_next", following)
    last_offset = F.coalesce(F.datediff("_next", F.col(period)), F.lit(step_days)) - step_days
    spread = counts.select(*keys, period, "n", F.explode(F.sequence(F.lit(0), last_offset, F.lit(step_days))).alias("_off"))
    n = F.when(F.col("_off") == 0, F.col("n")).otherwise(0).cast("bigint")
    return spread.select(*keys, F.date_add(period, F.col("_off")).alias(period), n.alias("n"))


def resample_daily(events: DataFrame, group: str = DISTRICT, ts: str = TS) -> DataFrame:
    """Zero-filled daily counts per group over each group's own date range."""
    counts = (
        events.where(F.col(group).isNotNull())
        .groupBy(F.col(group), event_date(ts).alias("event_date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return gap_fill(counts, group, "event_date", 1)


def resample_weekly(events: DataFrame, group: str = DISTRICT, ts: str = TS) -> DataFrame:
    """Zero-filled Monday-to-Sunday counts per group, labelled by the Sunday."""
    counts = (
        events.where(F.col(group).isNotNull())
        .groupBy(F.col(group), week_end(event_date(ts)).alias("week_end"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return gap_fill(counts, group, "week_end", 7)


def nth_latest(series: DataFrame, group: str, period: str, nth: int = 2) -> DataFrame:
    """Each group's ``nth`` latest period; groups with fewer periods give no row.

    Spark plans the rank filter as a per-group limit, so only ``nth`` rows per
    group survive the sort.
    """
    rank = F.row_number().over(Window.partitionBy(group).orderBy(F.col(period).desc()))
    return series.withColumn("_rank", rank).where(F.col("_rank") == nth).drop("_rank")


def with_total_order_rank(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """Number rows 1..n in a total order; for small, already limited results."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def group_date_grid(groups: DataFrame, group: str, dates: DataFrame, date_col: str = "event_date") -> DataFrame:
    """Every (group, date) pair for the distinct groups and the given dates.

    Each group row generates the dates of the span of ``dates`` and an
    equi-join keeps only dates present in ``dates``; both inputs are small
    (a vocabulary and a calendar), so no pairs of records are ever formed.
    """
    bounds = dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return groups.select(group).limit(0).withColumn(date_col, F.lit(None).cast("date"))
    span = F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]))
    return (
        groups.select(group).distinct()
        .select(group, F.explode(span).alias(date_col))
        .join(dates.select(date_col).distinct(), date_col, "inner")
        .select(group, date_col)
    )

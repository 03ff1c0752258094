"""Estimate final daily totals while records are still being published.

Records reach the table days after their incident. How much a date's total
grows from one day of delay to the next is learnt from all dates that are old
enough to tell, and carried over the delays that a recent date still has
ahead (a chain ladder, as in claims reserving).

The counts needed are differences of two running sums: by delay and by age.
So a table with one row per day of delay is enough, and no count is ever
spread over the later days it takes part in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatline.functions.columns import event_date


def settled_totals(events: DataFrame, ts: str = "incident_datetime", published: str = "data_as_of") -> DataFrame:
    """``event_date, n, settled_share, expected_n`` for every date with published records.

    ``settled_share`` is the part of the date's final total that has probably
    been published by the last complete publication day, and ``expected_n``
    that total. Records published later are left out, undated ones too. An
    empty table gives an empty result.
    """
    latest = events.agg(F.max(F.to_date(published))).first()[0]
    last_day = F.date_sub(F.lit(latest).cast("date"), 1)
    dated = events.select(event_date(ts).alias("event_date"), F.to_date(published).alias("published"))
    cells = dated.where(F.col("published") <= last_day).groupBy("event_date", "published").agg(F.count(F.lit(1)).alias("n"))
    delay = F.greatest(F.datediff("published", "event_date"), F.lit(0))
    age = F.datediff(last_day, F.col("event_date"))
    days = cells.select(
        F.explode(
            F.array(
                F.struct(delay.alias("day"), F.col("n").alias("published"), F.lit(0).cast("bigint").alias("aged")),
                F.struct(age.alias("day"), F.lit(0).cast("bigint").alias("published"), F.col("n").alias("aged")),
            )
        ).alias("c")
    )
    days = days.groupBy("c.day").agg(F.sum("c.published").alias("published"), F.sum("c.aged").alias("aged"))

    # Published within less than ``day`` days, on dates at least ``day`` days old.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("published") - F.col("aged")).over(earlier), F.lit(0))
    growth = F.when((F.col("day") > 0) & (before > 0), (before + F.col("published")) / before).otherwise(1.0)
    ahead = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    factor = F.coalesce(F.product("growth").over(ahead), F.lit(1.0))
    totals = days.withColumn("growth", growth).withColumn("settled_share", 1 / factor).where("aged > 0")
    return totals.select(
        F.date_sub(last_day, F.col("day")).alias("event_date"),
        F.col("aged").alias("n"),
        "settled_share",
        (F.col("aged") / F.col("settled_share")).alias("expected_n"),
    )

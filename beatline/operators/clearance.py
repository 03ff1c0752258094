"""How long incidents stay open, as survival curves per category.

Incidents that are still open count for as long as they were followed (the
product-limit estimate), so recent ones don't make clearance look faster than
it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def clearance_curves(history: DataFrame, still_open: str = "Open or Active") -> DataFrame:
    """``incident_category, day, at_risk, cleared, open_share`` from all record versions.

    An incident starts with its earliest report and is cleared by its first
    version with another resolution than ``still_open``. It belongs to the
    category it was first published under; without one it is left out. Versions
    without incident, date or report time don't count.

    Incidents are added up per category and day before any window, so those
    see one row per day and a hot category is no hot task.
    """
    known = history.where("incident_id IS NOT NULL AND valid_from IS NOT NULL AND report_datetime IS NOT NULL")
    resolved = F.col("resolution").isNotNull() & (F.col("resolution") != still_open)
    incidents = known.groupBy("incident_id").agg(
        F.to_date(F.min("report_datetime")).alias("start"),
        F.to_date(F.min(F.when(resolved, F.col("valid_from")))).alias("end"),
        F.min_by("incident_category", F.struct("valid_from", "row_id")).alias("incident_category"),
        F.to_date(F.max("valid_from")).alias("seen"),
    )
    # Cleared incidents by duration, open ones by start: their end is the last date of all.
    open_since = F.when(F.col("end").isNull(), F.col("start"))
    duration = F.when(F.col("end").isNotNull(), F.greatest(F.datediff("end", "start"), F.lit(0)))
    cells = incidents.groupBy("incident_category", duration.alias("day"), open_since.alias("open_since")).agg(
        F.count(F.lit(1)).alias("n"), F.max("seen").alias("seen")
    )
    followed = F.greatest(F.datediff(F.max("seen").over(Window.partitionBy()), F.col("open_since")), F.lit(0))
    days = (
        cells.select("incident_category", F.coalesce("day", followed).alias("day"), "n", F.col("day").isNotNull().alias("ended"))
        .where("incident_category IS NOT NULL")
        .groupBy("incident_category", "day")
        .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("ended"), F.col("n")).otherwise(0)).alias("cleared"))
    )
    per_category = Window.partitionBy("incident_category")
    at_risk = F.sum("n").over(per_category.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0))
    curve = days.withColumn("at_risk", at_risk).where("cleared > 0")
    share = F.product(1 - F.col("cleared") / F.col("at_risk")).over(
        per_category.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    )
    return curve.select("incident_category", "day", "at_risk", "cleared", share.alias("open_share"))

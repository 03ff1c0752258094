"""Keyed merge of feed records into the report table.

One shuffle on ``row_id``: target rows and source records are stacked, each
tagged with its precedence, and a ``max_by`` aggregation keeps the winning
version per key. ``max_by`` combines partially before the shuffle, so
repeated copies of a hot key collapse map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatline.sources.schemas import INCIDENT_COLUMNS


def stacked_states(target: DataFrame, source: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Target rows and source records as states of one table, with ``_src, _fetch, _line`` to tell which of two counts."""
    extra = extra or []
    tgt = target.select(
        *INCIDENT_COLUMNS,
        *[F.lit(None).cast(source.schema[c].dataType).alias(c) for c in extra],
        F.lit(0).alias("_src"),
        F.lit(None).cast("bigint").alias("_fetch"),
        F.lit(None).cast("bigint").alias("_line"),
    )
    src = source.select(
        *INCIDENT_COLUMNS,
        *extra,
        F.lit(1).alias("_src"),
        F.col("fetch_id").alias("_fetch"),
        F.col("line_no").alias("_line"),
    )
    return tgt.unionByName(src)


def newest_versions(target: DataFrame, source: DataFrame, key: str = "row_id", extra: list[str] | None = None) -> DataFrame:
    """One row per key of either input, holding its newest published version.

    Precedence: greater ``data_as_of`` (NULL loses to any timestamp), then a
    source record over a target row, then greater ``fetch_id``, then greater
    ``line_no``. Exact target repeats collapse to one row. ``extra`` names
    source-only columns to carry along (NULL for target rows).
    """
    extra = extra or []
    stacked = stacked_states(target, source, extra)
    value_cols = [c for c in INCIDENT_COLUMNS if c != key] + extra
    precedence = F.struct(
        F.col("data_as_of").isNotNull(), F.col("data_as_of"), F.col("_src"), F.col("_fetch"), F.col("_line")
    )
    winners = stacked.groupBy(key).agg(F.max_by(F.struct(*value_cols), precedence).alias("_w"))
    return winners.select(key, *[F.col("_w")[c].alias(c) for c in value_cols]).select(*INCIDENT_COLUMNS, *extra)


def version_history(target: DataFrame, source: DataFrame, key: str = "row_id", moment: str = "data_as_of") -> DataFrame:
    """Every version of each key: its number, period of validity, what changed, and its values.

    States are ordered by ``moment``, undated ones first; of several states at
    one moment the one that ``newest_versions`` prefers counts. A state opens
    a new version only if some value differs from the state before; NULL
    equals NULL and NaN equals NaN. All windows share one shuffle and one sort
    by key and moment, and look one row back or ahead only.
    """
    values = [c for c in INCIDENT_COLUMNS if c not in (key, moment)]
    states, per_key = stacked_states(target, source), Window.partitionBy(key)
    following = F.lead(F.struct(moment)).over(per_key.orderBy(moment, "_src", "_fetch", "_line"))
    superseded = F.coalesce(following[moment].eqNullSafe(F.col(moment)) & following.isNotNull(), F.lit(False))
    states = states.withColumn("_superseded", superseded).where(~F.col("_superseded"))

    in_time = per_key.orderBy(moment)
    states = states.withColumn("_before", F.lag(F.struct(*values)).over(in_time))
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in values]))
    first = F.col("_before").isNull()
    changed = F.when(first, F.array().cast("array<string>")).otherwise(differing)
    versions = states.withColumn("changed", changed).where(first | (F.size("changed") > 0))
    return versions.select(
        key,
        F.row_number().over(in_time).cast("bigint").alias("version"),
        F.col(moment).alias("valid_from"),
        F.lead(moment).over(in_time).alias("valid_to"),
        "changed",
        *values,
    )


def restored(history: DataFrame, moment, key: str = "row_id") -> DataFrame:
    """The table as it stood at ``moment``: each key's version that was valid then.

    Undated first versions count as older than any moment. ``data_as_of``
    becomes the moment at which the version began.
    """
    at = F.lit(moment).cast("timestamp_ntz")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    valid = history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    return valid.withColumn("data_as_of", F.col("valid_from")).select(*INCIDENT_COLUMNS)


def latest_record_versions(records: DataFrame, key: str = "row_id") -> DataFrame:
    """Per key, the record with the greatest (data_as_of, fetch_id, line_no)."""
    value_cols = [c for c in records.columns if c != key]
    precedence = F.struct(
        F.col("data_as_of").isNotNull(), F.col("data_as_of"), F.col("fetch_id"), F.col("line_no")
    )
    winners = records.groupBy(key).agg(F.max_by(F.struct(*value_cols), precedence).alias("_w"))
    return winners.select(key, *[F.col("_w")[c].alias(c) for c in value_cols]).select(*records.columns)

"""Parsing and validation of raw API records (one JSON object text per row).

Every key is read as text, then cast, so a value of an unexpected JSON type
never makes a whole body unreadable. A body is valid when it is a JSON object
whose ``row_id`` is integer text and whose ``incident_datetime`` is an ISO
local timestamp naming a real date and time. Invalid rows carry the first
failing check as their reason; they are kept for a quarantine, never
dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from beatline.sources.schemas import INCIDENT_COLUMNS, INCIDENT_REPORTS

CORRUPT = "_corrupt_record"
ISO_LOCAL_TIMESTAMP = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?\z"
INTEGER_TEXT = r"\A[+-]?\d+\z"
# What JSON itself allows, and no more.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_TEXT_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in INCIDENT_COLUMNS] + [StructField(CORRUPT, StringType(), True)]
)


def _safe(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def iso_timestamp(text: Column) -> Column:
    """Timestamp of ISO local text yyyy-MM-ddTHH:mm:ss[.f], cut to microseconds; NULL if not one."""
    return F.when(
        text.rlike(ISO_LOCAL_TIMESTAMP), F.regexp_replace(text, r"(\.\d{6})\d+", "$1").try_cast("timestamp_ntz")
    )


def integer_text(text: Column) -> Column:
    """BIGINT of integer text, NULL if the text is not an integer in range."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_bodies(pages: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_j`` (the body's keys as text), ``_online`` and ``reason`` (NULL when valid)."""
    parsed = F.from_json(F.col(body), _TEXT_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, **STRICT_JSON})
    # A parser stops at the end of the first object. In brackets, whatever follows it is an error or a second item.
    alone = F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>", STRICT_JSON)) == 1
    # Only true and false themselves are booleans, so that key is read once more under its own type.
    online = F.from_json(F.col(body), "filed_online boolean", STRICT_JSON)["filed_online"]
    out = pages.withColumn("_j", parsed).withColumn("_online", online)
    j = F.col("_j")
    is_object = _safe(F.col(body).rlike(r"\A[ \t\r\n]*\{") & alone & j.isNotNull() & j[CORRUPT].isNull())
    has_id = _safe(integer_text(j["row_id"]).isNotNull())
    has_time = _safe(iso_timestamp(j["incident_datetime"]).isNotNull())
    reason = (
        F.when(~is_object, F.lit("not_json"))
        .when(~has_id, F.lit("no_row_id"))
        .when(~has_time, F.lit("bad_datetime"))
    )
    return out.withColumn("reason", reason)


def _typed(name: str, dtype: str) -> Column:
    text = F.col("_j")[name]
    if name == "incident_date":
        return F.to_date(iso_timestamp(F.col("_j")["incident_datetime"])).alias(name)
    if dtype == "timestamp_ntz":
        return iso_timestamp(text).alias(name)
    if dtype == "bigint":
        return integer_text(text).alias(name)
    if dtype == "double":
        return text.try_cast("double").alias(name)
    if dtype == "boolean":
        return F.col("_online").alias(name)
    return text.alias(name)


def typed_columns(keep: list[str]) -> list[Column]:
    """The ``keep`` columns and all typed incident columns, to select from parsed rows."""
    return [*(F.col(c) for c in keep), *(_typed(f.name, f.dataType.simpleString()) for f in INCIDENT_REPORTS.fields)]


def typed_records(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Valid rows as typed incident records, preceded by the ``keep`` columns."""
    return parsed.where(F.col("reason").isNull()).select(*typed_columns(keep))


def rejected_rows(parsed: DataFrame, keep: list[str], body: str = "body") -> DataFrame:
    """Invalid rows with their reason and the body copied unchanged."""
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "reason", body)

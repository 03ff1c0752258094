"""CSV extracts of the report table that load back unchanged.

Options are pinned on both sides so that a round trip keeps every value:
quotes are doubled rather than backslash-escaped (text holds backslashes),
whitespace is never trimmed (categories can end in a space), an unquoted
empty field is NULL while a quoted one is the empty string, timestamps keep
microseconds, and records may span lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

# On read, the parser hands back ``nullValue`` for unquoted empty fields and
# ``emptyValue`` for quoted ones; Spark then maps ``nullValue`` to NULL. A
# marker that text never holds keeps the two apart.
NULL_MARKER = "\u2400null\u2400"

READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "nullValue": NULL_MARKER, "emptyValue": ""}


#: Files whose records span lines can't be split, so one task reads a whole file.
FILE_RECORDS = 250_000


def write_csv_snapshot(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as header CSV files of at most ``FILE_RECORDS`` records, without an index column."""
    df.write.mode(mode).options(**CSV_OPTIONS).option("maxRecordsPerFile", FILE_RECORDS).csv(path)


def read_csv_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_csv_snapshot`` under a declared schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)

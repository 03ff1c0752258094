"""Find credentials in texts and tell live-looking ones from copied examples.

Fixed patterns find assigned secrets, access keys and long hex strings. A
wider pattern proposes other opaque strings, and the corpus decides on those:
a string that many owners or very many repositories have is an example that
gets copied, one that a single owner has in few places is likely a credential
in use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.llm.storage import stored


@dataclass(frozen=True)
class SecretKind:
    """A pattern; a match counts if its group ``value_group`` has ``least`` characters."""

    name: str
    pattern: str
    value_group: int
    least: int


KINDS = (
    SecretKind(
        "assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6
    ),
    SecretKind("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretKind("hex", r"[0-9a-f]+", 0, 24),
)
#: Strings with a digit, a small and a capital letter that are too long for a word.
OPAQUE = SecretKind(
    "opaque", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[A-Z0-9+/_-]*+[a-z])(?=[a-z0-9+/_-]*+[A-Z])[A-Za-z0-9+/_-]{20,}", 0, 20
)
_SPAN = "array<struct<start:int,rank:int,kind:string,end:int,value:bigint>>"


def _quick(kind: SecretKind) -> str:
    """A cheaper pattern that every text with a match that counts has."""
    return {"hex": r"[0-9a-f]{24}", "access": r"AKIA[A-Z0-9]{16}"}.get(kind.name, kind.pattern)


def spans(text: Column, kind: SecretKind, rank: int) -> Column:
    """The leftmost non-overlapping matches of one kind, in code points.

    Each step over the text takes what lies before a match and the match, so
    the lengths add up to the positions.
    """
    step = F.lit(rf"(?s)(.*?)(?:({kind.pattern})|\z)")
    pieces = F.arrays_zip(F.regexp_extract_all(text, step, F.lit(1)).alias("gap"), F.regexp_extract_all(text, step, F.lit(2)).alias("match"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        value = F.regexp_extract(piece["match"], kind.pattern, kind.value_group)
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"), end.alias("end"), F.xxhash64(value).alias("value")
        )
        found = F.when(F.length(value) >= kind.least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    empty = F.array().cast(_SPAN)
    start = F.struct(F.lit(0).alias("at"), empty.alias("found"))
    return F.when(text.rlike(_quick(kind)), F.aggregate(pieces, start, add, lambda s: s["found"])).otherwise(empty)


def ownership(candidates: DataFrame) -> DataFrame:
    """How many owners and repositories have each ``value``.

    Repeats within a repository, then within an owner, are combined before
    values are counted, so a value that is everywhere costs no more than others.
    """
    by_repo = candidates.groupBy("value", "owner", "repo").agg(F.count("*").alias("n"))
    by_owner = by_repo.groupBy("value", "owner").agg(F.count("*").alias("repos"))
    return by_owner.groupBy("value").agg(F.count("*").alias("n_owners"), F.sum("repos").alias("n_repos"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", repo_col: str = "doc_id", copied_from: int = 3, copied_repos: int = 20) -> DataFrame:
    """Locate secrets in every text and count those that look live.

    Returns for each row ``doc_id``, ``base`` (spans of the fixed kinds),
    ``spans`` (those and opaque strings that aren't copied), both in order of
    start and kind, and ``n_live`` and ``n_copied``: how many spans hold a live
    and a copied value. A value is copied if it has ``copied_from`` owners or
    ``copied_repos`` repositories or more, and live if it isn't copied and has
    one owner. A null text is empty; null owners and repositories count as one
    each. Repeated rows are judged each by itself. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("doc_id"),
            F.col(owner_col).alias("owner"),
            F.col(repo_col).alias("repo"),
            F.concat(*(spans(text, kind, i) for i, kind in enumerate(KINDS))).alias("base"),
            spans(text, OPAQUE, len(KINDS)).alias("opaque"),
        ),
        "secret-candidates",
    )
    # An opaque string inside a span of a fixed kind is no find of its own.
    new = F.filter("opaque", lambda o: ~F.exists("base", lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"])))
    found = rows.select("row", "owner", "repo", F.inline(F.concat("base", new)))
    copied = (F.col("n_owners") >= copied_from) | (F.col("n_repos") >= copied_repos)
    judged = found.join(ownership(found), "value").withColumn("copied", copied).where((F.col("kind") != OPAQUE.name) | ~F.col("copied"))
    span = F.struct("start", "rank", "kind", "end")
    by_row = judged.groupBy("row").agg(
        F.sort_array(F.collect_list(span)).alias("spans"),
        F.count_if(~F.col("copied") & (F.col("n_owners") == 1)).alias("n_live"),
        F.count_if("copied").alias("n_copied"),
    )
    return rows.join(by_row, "row", "left").select(
        "doc_id",
        F.sort_array("base").alias("base"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")).alias("spans"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_copied")),
    )


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

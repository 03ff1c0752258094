"""Quality rules with thresholds that adapt to each language and source.

Every text is measured once. The measures' quantile sketches are built per
language and source, merged upwards for groups with few texts, and turned
into fences: a text is rejected if a measure lies far outside what is usual
where it comes from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.llm.scan import NOT_BLANK, mixed, shingles, text_slices, words_of
from beatline.llm.storage import ready_for_texts, stored

MIN_WORDS = 50
WINDOW = 3
MEASURED = ["n_words", "word_chars", "n_symbols", "n_upper", "n_dup_lines", "n_repeat_words"]

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[ord("A") : ord("Z") + 1] = True


@dataclass(frozen=True)
class Fence:
    """Reject ``value`` above the upper quartile by ``reach`` times the quartile range, but never by less than ``slack``."""

    name: str
    value: Column
    slack: float
    reach: float = 6.0


def default_fences() -> list[Fence]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [
        Fence("symbols_per_word", F.col("n_symbols") / words, 0.3),
        Fence("upper_share", F.col("n_upper") / F.greatest(F.col("word_chars"), F.lit(1)), 0.3),
        Fence("repeated_share", F.col("n_repeat_words") / words, 0.4),
        Fence("word_length", F.col("word_chars") / words, 4.0),
    ]


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _measure(column: pa.Array) -> pa.Array:
    out = [[np.zeros(0, np.int64)] for _ in MEASURED]
    for texts in text_slices(column):
        n = len(texts.starts)
        words = words_of(texts)
        window, text = shingles(words, WINDOW)
        full = np.diff(words.bounds)[text] >= WINDOW
        window, text = window[full], text[full]
        # The position of a window's first word: its place in its text after the text's first word.
        start = np.arange(len(text)) - np.searchsorted(text, text) + words.bounds[text]
        window = window ^ mixed(text.astype(np.uint64), 8)  # equal only within one text
        order = np.argsort(window)
        same = window[order][1:] == window[order][:-1]
        twice = np.zeros(len(order), bool)
        twice[1:] |= same
        twice[:-1] |= same
        covered = np.zeros(len(words.hashes), bool)
        for i in range(WINDOW):
            covered[start[order[twice]] + i] = True
        characters = NOT_BLANK[texts.data] & ((texts.data & 0xC0) != 0x80)
        raw = texts.data.tobytes()
        counts = [
            np.diff(words.bounds),
            texts.per_text(characters),
            texts.per_text(_SYMBOLS[texts.data]),
            texts.per_text(_UPPER[texts.data]),
            np.array([_repeated_lines(raw[a:b]) for a, b in zip(texts.starts, texts.ends, strict=True)], np.int64),
            np.bincount(words.text[covered], minlength=n),
        ]
        for held, new in zip(out, counts, strict=True):
            held.append(new)
    return pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in out], MEASURED)


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures to every row, replacing columns that have their names.

    ``n_words`` counts runs of characters other than ASCII white space and
    ``word_chars`` their characters, ``n_symbols`` the characters
    ``# * $ % & | < >`` and ``n_upper`` the letters A-Z. ``n_dup_lines``
    counts lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words inside three-word windows that occur more
    than once in the text. A null text measures like an empty one.
    """
    ready_for_texts(docs.sparkSession)
    measure = F.arrow_udf(_measure, "struct<" + ",".join(f"{c}:bigint" for c in MEASURED) + ">")
    kept = [c for c in docs.columns if c.lower() not in MEASURED]
    return docs.select(*kept, measure.asNondeterministic()(F.col(text_col)).alias("_m")).select(*kept, "_m.*")


def base_failed() -> Column:
    """The fixed rule: fewer than 50 words, or more than half of them repeated."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def adaptive_limits(
    measures: DataFrame, groups: tuple[str, str] = ("lang", "source"), fences: list[Fence] | None = None, min_rows: int = 200
) -> DataFrame:
    """The highest accepted value of every fence, for each language and source.

    Quantile sketches are aggregated once per group. A group with fewer than
    ``min_rows`` texts takes its limits from the merged sketches of its
    language, and a language with too few from those of the whole corpus.
    Texts that fail the fixed rule say nothing about what is usual and are
    left out; a group that has no others takes the wider limits.
    """
    fences = fences or default_fences()
    lang, source = groups
    names = [f.name for f in fences]
    usual = F.when(~base_failed(), F.lit(True))
    level = stored(
        measures.groupBy(lang, source).agg(
            F.count(usual).alias("n"),
            *(F.kll_sketch_agg_double(F.when(usual, f.value.cast("double"))).alias(f.name) for f in fences),
        ),
        "quality-sketches",
    )
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(c).alias(c) for c in names)]
    by_lang = level.groupBy(lang).agg(*merged)

    def upper(sketch: Column, fence: Fence) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return high + F.greatest(F.lit(fence.slack), fence.reach * (high - low))

    def limits(tag: str, fallback: dict[str, Column]) -> list[Column]:
        enough = F.col("n") >= min_rows
        return [F.when(enough, upper(F.col(f.name), f)).otherwise(fallback[f.name]).alias(tag + f.name) for f in fences]

    every = by_lang.agg(*merged).select(*(F.when(F.col("n") > 0, upper(F.col(f.name), f)).alias(f.name) for f in fences)).first()
    of_corpus = {c: F.lit(every[c]).cast("double") for c in names}
    of_lang = by_lang.select(F.col(lang).alias("_lang"), *limits("_lang_", of_corpus))
    return level.join(of_lang, F.col(lang).eqNullSafe(F.col("_lang"))).select(
        F.col(lang).alias("_lang"),
        F.col(source).alias("_source"),
        *limits("_max_", {c: F.col(f"_lang_{c}") for c in names}),
    )


def judged(measures: DataFrame, limits: DataFrame, groups: tuple[str, str] = ("lang", "source"), fences: list[Fence] | None = None) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured rows.

    ``kept`` is false if the fixed rule fails or a measure passes the limit
    of the row's language and source; null is a language or source like any
    other. Where no limit exists the fixed rule decides alone.
    """
    fences = fences or default_fences()
    lang, source = groups
    same = measures[lang].eqNullSafe(limits["_lang"]) & measures[source].eqNullSafe(limits["_source"])
    out = F.lit(False)
    for f in fences:
        out |= F.coalesce(f.value > F.col(f"_max_{f.name}"), F.lit(False))
    joined = measures.join(limits, same, "left")
    columns = [c for c in measures.columns if c.lower() not in ("base_failed", "kept")]
    return joined.select(*columns, base_failed().alias("base_failed"), (~base_failed() & ~out).alias("kept"))

"""Find each language's strongest collocations: phrases of two to four words that stay together.

A phrase's score says how much of its two parts' occurrences it covers, at
the cut where it covers the least. The count of a phrase bounds the score of
everything that grows from it, since a longer phrase is never more frequent
and must still be measured against the same first (or last) word. So growth
goes best first: a limit is set to where enough word pairs score higher, only
phrases whose bound reaches it grow, and the limit falls for those languages
that don't have enough results yet.

Texts are read once for each phrase length. Which phrases may grow reaches the
tasks as bitmaps of a fixed size; a hash that collides there costs a count
that isn't needed and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.llm.marks import marked, marks_of
from beatline.llm.scan import LOWER_CASE, NOT_BLANK, mixed, text_slices, words_of
from beatline.llm.storage import stored
from beatline.session import ship_package

LONGEST = 4
#: Text that a task counts at once.
BLOCK_BYTES = 4 << 20
#: Groups into which a language's results are dealt before the last ranking.
RANK_GROUPS = 64

BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?\n\v\f\r"]] = True
IN_WORD = NOT_BLANK & ~BREAKS
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def phrase_hashes(lang: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """A hash for each phrase, given by the hashes of its language and of its words."""
    value = lang.view(np.uint64)
    for word in words:
        value = mixed(value * _FACTOR + word.view(np.uint64))
    return value


def _names(size: int, first: int = 1) -> list[str]:
    return [f"w{i}" for i in range(first, first + size)]


def _marks(phrases: DataFrame, size: int) -> np.ndarray:
    """A bitmap of the hashes of all phrases."""

    @F.arrow_udf("bigint")
    def hashes(lang: pa.Array, *words: pa.Array) -> pa.Array:
        return pa.array(phrase_hashes(lang.to_numpy(), [w.to_numpy() for w in words]).view(np.int64))

    return marks_of(phrases.select(hashes("lang_key", *_names(size))))


def _words(docs: DataFrame) -> DataFrame:
    """``lang_key, w1, word, n``: every word and its count; the row without a word counts all of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang_key"].to_numpy()
            for texts in text_slices(batch["text"], BLOCK_BYTES):
                words = words_of(texts, IN_WORD, LOWER_CASE)
                lang = langs[texts.first + words.text]
                _, first, n = np.unique(phrase_hashes(lang, [words.hashes]), return_index=True, return_counts=True)
                begin = words.starts[first]
                ends = np.append(np.flatnonzero(~IN_WORD[texts.data]), len(texts.data))
                stop = np.minimum(ends[np.searchsorted(ends, begin)], texts.ends[words.text[first]])
                data = LOWER_CASE[texts.data].tobytes()
                names = [data[a:b].decode("utf-8", "replace") for a, b in zip(begin.tolist(), stop.tolist(), strict=True)]
                every, total = np.unique(lang, return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {
                        "lang_key": np.concatenate((lang[first], every)),
                        "w1": np.concatenate((words.hashes[first].view(np.int64), np.zeros(len(every), np.int64))),
                        "word": pa.array(names + [None] * len(every), pa.string()),
                        "n": np.concatenate((n, total)),
                    }
                )

    parts = docs.mapInArrow(count, "lang_key bigint, w1 bigint, word string, n bigint")
    return parts.groupBy("lang_key", "w1", "word").agg(F.sum("n").alias("n"))


def _phrases(docs: DataFrame, size: int, common: np.ndarray, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> DataFrame:
    """Count phrases of ``size`` words: ``lang_key, w1, w2, ..., n``.

    All their words, or word pairs from three words on, must be marked as
    ``common``, and their first words marked in ``starts`` or their last ones in ``ends``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((common, starts, ends))
    names = _names(size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, starts, ends = shared.value
        for batch in batches:
            langs = batch["lang_key"].to_numpy()
            for texts in text_slices(batch["text"], BLOCK_BYTES):
                words = words_of(texts, IN_WORD, LOWER_CASE)
                places = len(words.hashes) - size + 1
                if places < 1:
                    continue
                lang, hashes = langs[texts.first + words.text], words.hashes
                # Numbers of text and break rise along the slice, so their sum is equal only within a piece.
                piece = np.cumsum(BREAKS[texts.data])[words.starts] + words.text
                fits = piece[:places] == piece[size - 1 :]
                reach = min(size - 1, 2)
                known = marked(common, phrase_hashes(lang[: len(lang) - reach + 1], [hashes[i : len(hashes) - reach + 1 + i] for i in range(reach)]))
                for i in range(size - reach + 1):
                    fits &= known[i : i + places]
                at = np.flatnonzero(fits)
                parts = [hashes[at + i] for i in range(size)]
                if starts is not None:
                    grows = marked(starts, phrase_hashes(lang[at], parts[:-1])) | marked(ends, phrase_hashes(lang[at], parts[1:]))
                    at, parts = at[grows], [part[grows] for part in parts]
                _, first, n = np.unique(phrase_hashes(lang[at], parts), return_index=True, return_counts=True)
                columns = {name: part[first].view(np.int64) for name, part in zip(names, parts, strict=True)}
                yield pa.RecordBatch.from_pydict({"lang_key": lang[at[first]], **columns, "n": n})

    parts = docs.mapInArrow(count, ", ".join(f"{c} bigint" for c in ["lang_key", *names, "n"]))
    return parts.groupBy("lang_key", *names).agg(F.sum("n").alias("n"))


def _covered(n: str, left: str, right: str) -> Column:
    """``floor(2000000 * n / (left + right))``, exact beyond 64 bits."""
    return F.expr(f"cast({n} as decimal(20,0)) * 2000000 div (cast({left} as decimal(20,0)) + cast({right} as decimal(20,0)))")


def _scored(phrases: DataFrame, size: int, counts: list[DataFrame]) -> DataFrame:
    """Add ``cut`` (score, first words, l, r of the lowest-scoring cut) and the counts of the outer words.

    ``counts[k - 1]`` has the phrases of k words. A phrase goes if any of its parts was never counted.
    """
    for k in range(1, size):
        for name, first, length in ((f"l{k}", 1, k), (f"r{k}", k + 1, size - k)):
            part = counts[length - 1].select("lang_key", *(F.col(a).alias(b) for a, b in zip(_names(length), _names(length, first), strict=True)), F.col("n").alias(name))
            phrases = phrases.join(part, ["lang_key", *_names(length, first)])
    cuts = [
        F.struct(_covered("n", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))
        for k in range(1, size)
    ]
    cut = F.array_min(F.array(*cuts)).alias("cut")
    return phrases.select("lang_key", *_names(size), "n", cut, F.col("l1").alias("n_first"), F.col(f"r{size - 1}").alias("n_last"))


def _limits(pairs: DataFrame, wanted: int) -> DataFrame:
    """``lang_key, least``: a score that at least ``wanted`` word pairs of the language reach, or 0."""
    steps = pairs.groupBy("lang_key", F.expr("cut.score div 1000 * 1000").alias("score")).count()
    falling = Window.partitionBy("lang_key").orderBy(F.desc("score"))
    reached = steps.withColumn("higher", F.sum("count").over(falling))
    return reached.groupBy("lang_key").agg(F.coalesce(F.max(F.expr(f"if(higher >= {wanted}, score, null)")), F.lit(0)).alias("least"))


def _open(scored: DataFrame, limits: DataFrame, outer: str) -> DataFrame:
    """Phrases from which one that reaches the limit can grow, away from the given outer word."""
    return scored.join(limits, "lang_key").where(_covered("n", outer, "n") >= F.col("least"))


def _survivors(scored: DataFrame, size: int, longer: DataFrame | None, limits: DataFrame, percent: int) -> DataFrame:
    """Phrases that reach the limit and don't mostly occur within one longer phrase."""
    found = scored.join(limits, "lang_key").where("cut.score >= least")
    if longer is not None:
        for first in (1, 2):
            inner = longer.groupBy("lang_key", *(F.col(c).alias(f"w{i}") for i, c in enumerate(_names(size, first), 1)))
            found = found.join(inner.agg(F.max("n").alias("n_longer")), ["lang_key", *_names(size)], "left")
            found = found.where(F.coalesce(100 * F.col("n_longer").cast("decimal(20,0)") < percent * F.col("n"), F.lit(True))).drop("n_longer")
    missing = [F.lit(None).cast("long").alias(name) for name in _names(LONGEST - size, size + 1)]
    return found.select("lang_key", *_names(size), *missing, "n", "cut")


def collocations(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", top: int = 2000, least_count: int = 30, percent: int = 80
) -> DataFrame:
    """The ``top`` highest-scoring phrases of each language.

    Texts are cut into pieces at ``.,;:!?`` and line breaks, and those into
    words at spaces and tabs; A-Z count as lower case. A phrase has two to
    four words of one piece and occurs ``least_count`` times or more. Cut in
    two, its score is 2000000 times its count over the sum of its parts'
    counts, rounded down; the lowest-scoring cut counts, the earliest of
    equals. A phrase is left out if a phrase that holds it occurs at least
    ``percent`` percent as often.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the phrase's count,
    those of its parts and that of all words. Equal scores rank by count, then
    by phrase. A null language counts as ``und`` and a null text as empty.
    Other columns are ignored, repeated rows count each time, and an empty
    table gives an empty result.
    """
    ship_package(docs.sparkSession)
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = docs.select(F.xxhash64(lang).alias("lang_key"), F.col(text_col).alias("text"))
    names = docs.select(F.xxhash64(lang).alias("lang_key"), lang.alias("lang")).distinct()

    words = stored(_words(texts).where((F.col("n") >= least_count) | F.col("word").isNull()), "word-counts")
    totals, words = words.where("word is null").select("lang_key", F.col("n").alias("total")), words.where("word is not null")
    pairs = stored(_phrases(texts, 2, _marks(words, 1)).where(F.col("n") >= least_count), "word-pairs")
    common = _marks(pairs, 2)
    pairs = stored(_scored(pairs, 2, [words]), "scored-pairs")

    settled, wanted, limits = [], 2 * top, stored(_limits(pairs, 2 * top), "score-limits")
    while True:
        counts, scored, found = [words, pairs], pairs, []
        for size in range(3, LONGEST + 1):
            starts, ends = (_marks(_open(scored, limits, outer), size - 1) for outer in ("n_first", "n_last"))
            longer = stored(_phrases(texts, size, common, starts, ends).where(F.col("n") >= least_count), "phrases")
            found.append(_survivors(scored, size - 1, longer, limits, percent))
            counts.append(longer)
            scored = stored(_scored(longer, size, counts), "scored-phrases")
        found.append(_survivors(scored, LONGEST, None, limits, percent))
        results = stored(reduce(DataFrame.unionByName, found), "collocations")
        enough = results.groupBy("lang_key").count().where(F.col("count") >= top)
        short = stored(limits.where("least > 0").join(enough, "lang_key", "left_anti").select("lang_key"), "open-languages")
        settled.append(results.join(short, "lang_key", "left_anti"))
        if short.isEmpty():
            break
        wanted *= 8
        limits = stored(_limits(pairs.join(short, "lang_key", "left_semi"), wanted), "score-limits")
        texts = texts.join(F.broadcast(limits.select("lang_key")), "lang_key", "left_semi")

    rows = reduce(DataFrame.unionByName, settled)
    for name in _names(LONGEST):
        rows = rows.join(words.select("lang_key", F.col("w1").alias(name), F.col("word").alias(f"text_{name}")), ["lang_key", name], "left")
    phrase = F.concat_ws(" ", *(f"text_{name}" for name in _names(LONGEST)))
    rows = rows.select("lang_key", phrase.alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    for dealt in (["lang_key", F.pmod(F.hash("phrase"), F.lit(RANK_GROUPS))], ["lang_key"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*dealt).orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return rows.join(totals, "lang_key").join(names, "lang_key").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")

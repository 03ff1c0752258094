"""Delete passages from later documents that an earlier one already has, sentence by sentence.

Texts are cut into pieces at line breaks and sentence ends, so a passage is
also found where it starts or ends within a line. Overlaps are found through
rare pieces. A piece that is short, and so may be common, is made rare by
reading it together with the pieces after it until they have as many words as
a passage that is worth deleting. The first document that has such a run is
aligned with every later one by a patience diff, and the aligned blocks go
from the later document, as do shared runs that the diff has no anchor for.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.llm.marks import marks_of, may_hold
from beatline.llm.scan import text_slices, words_of
from beatline.llm.storage import ready_for_texts, stored

MIN_WORDS = 30
#: A sentence with the blanks after it, or the rest of a line.
SENTENCE = r"""(?s).+?(?:[.!?]["')\]]?[ \t]+(?=[^ \t])|\z)"""


def _word_counts(column: pa.Array) -> pa.Array:
    """Words in each piece of each text."""
    counts = [np.diff(words_of(pieces).bounds) for pieces in text_slices(column.flatten())]
    ends = np.cumsum([0, *column.value_lengths().fill_null(0).to_pylist()])
    return pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(np.concatenate([np.zeros(0, np.int32), *counts]).astype(np.int32)))


def rare_runs(hashes: list[int], words: list[int], min_words: int) -> dict[int, int]:
    """By its start, a hash of the shortest run from each piece on that has ``min_words`` words."""
    found, end, held = {}, 0, 0
    for start in range(len(hashes)):
        while held < min_words and end < len(hashes):
            held += words[end]
            end += 1
        if held < min_words:
            break
        if words[start]:
            found[start] = hashes[start] if end == start + 1 else hash(tuple(hashes[start:end]))
        held -= words[start]
    return found


def aligned_blocks(earlier: list[int], later: list[int]) -> list[tuple[int, int]]:
    """Blocks ``start, end`` of ``later`` that a patience diff aligns with ``earlier``.

    Pieces that occur once on both sides anchor the alignment; the longest
    series of anchors in the same order on both sides counts. Each anchor
    grows over equal pieces around it. Between anchors the diff starts again,
    since pieces may be unique there that aren't so in the whole.
    """
    taken: list[tuple[int, int]] = []
    open_parts = [(0, len(earlier), 0, len(later))]
    while open_parts:
        a, a_end, b, b_end = open_parts.pop()
        begin = b
        while a < a_end and b < b_end and earlier[a] == later[b]:
            a, b = a + 1, b + 1
        stop = b_end
        while a < a_end and b < b_end and earlier[a_end - 1] == later[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
        taken += [(x, y) for x, y in ((begin, b), (b_end, stop)) if x < y]
        anchors = _ordered(_unique(earlier, a, a_end), _unique(later, b, b_end))
        if anchors:
            corners = [(a, b), *anchors, (a_end, b_end)]
            # An anchor opens the part behind it, where the common start takes it in.
            open_parts += [(x, x2, y, y2) for (x, y), (x2, y2) in zip(corners, corners[1:], strict=False) if x < x2 and y < y2]
    return _joined(taken)


def _joined(blocks: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(blocks):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _unique(pieces: list[int], start: int, end: int) -> dict[int, int]:
    place: dict[int, int] = {}
    for i in range(start, end):
        place[pieces[i]] = -1 if pieces[i] in place else i
    return {piece: i for piece, i in place.items() if i >= 0}


def _ordered(left: dict[int, int], right: dict[int, int]) -> list[tuple[int, int]]:
    """The longest series of common unique pieces that ascends on both sides."""
    pairs = [(i, right[piece]) for piece, i in left.items() if piece in right]
    piles: list[int] = []
    tops: list[int] = []
    back = [-1] * len(pairs)
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(piles, j)
        back[k] = tops[pile - 1] if pile else -1
        piles[pile : pile + 1], tops[pile : pile + 1] = [j], [k]
    out, k = [], tops[-1] if tops else -1
    while k >= 0:
        out.append(pairs[k])
        k = back[k]
    return out[::-1]


def _run_blocks(earlier: list[int], later: list[int], words: list[int], min_words: int) -> list[tuple[int, int]]:
    """Blocks of ``later`` around every run that ``earlier`` has too, however often either repeats it."""
    size = dict(zip(later, words, strict=True))
    first: dict[int, int] = {}
    # A piece that the later side lacks can be in no shared run, so its size doesn't matter.
    for start, run in rare_runs(earlier, [size.get(piece, min_words) for piece in earlier], min_words).items():
        first.setdefault(run, start)
    blocks, end = [], 0
    for start, run in rare_runs(later, words, min_words).items():
        if start < end or run not in first:
            continue
        a, b = first[run], start
        while a and b > end and earlier[a - 1] == later[b - 1]:
            a, b = a - 1, b - 1
        begin, a, end = b, first[run], start
        while a < len(earlier) and end < len(later) and earlier[a] == later[end]:
            a, end = a + 1, end + 1
        blocks.append((begin, end))
    return blocks


def copied_blocks(earlier: list[int], later: list[int], words: list[int], min_words: int) -> list[tuple[int, int]]:
    """Blocks of at least ``min_words`` words in the later document that the earlier one has.

    A diff keeps one order, so blocks that moved are found by aligning what
    is left until nothing long enough remains. Passages that stand several
    times on one side give a diff no anchor; their runs are looked up last.
    """
    found: list[tuple[int, int]] = []
    rest = list(later)
    while True:
        blocks = [(a, b) for a, b in aligned_blocks(earlier, rest) if sum(words[a:b]) >= min_words]
        if not blocks:
            return _joined(found + _run_blocks(earlier, rest, words, min_words))
        found += blocks
        for a, b in blocks:
            rest[a:b] = range(-1 - a, -1 - b, -1)  # equal to no piece of the other side


def _without(column: pa.Array, blocks: pa.Array) -> pa.Array:
    """Texts, given as the pieces of each line, without the pieces in their blocks, and how many lines lost any."""
    out = []
    for lines, found in zip(column.to_pylist(), blocks.to_pylist(), strict=True):
        if found is None:
            out.append(None)
            continue
        gone = {i for block in found for i in range(block["start"], block["end"])}
        left, at, n_changed = [], 0, 0
        for line in lines:
            rest = [piece for i, piece in enumerate(line, at) if i not in gone]
            at += len(line)
            n_changed += len(rest) < len(line)
            if rest:
                left.append("".join(rest))
        out.append({"text": "\n".join(left), "n": n_changed})
    return pa.array(out, pa.struct([("text", pa.string()), ("n", pa.int32())]))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Delete long passages that a document with a smaller id has too.

    Returns every row and column of ``docs`` with a shortened text, and
    ``n_deleted_lines``, the lines that lost all or some of their sentences.
    A passage is a block of whole sentences or lines with ``min_words`` words
    or more that both documents have; blanks at their ends don't count. One
    copy of it stays, in the first document. Rows without an id or text are
    left alone. Rows with the same id and text are one document; those with
    the same id and other texts are ordered by a hash of the text. A text that
    loses all its lines becomes empty. An empty table gives an empty result.
    """
    ready_for_texts(docs.sparkSession)
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))

    def cut(text: str) -> Column:
        """The pieces of each line of a text column."""
        return F.transform(F.split(text, "\n"), lambda line: F.when(line == "", F.array(line)).otherwise(F.regexp_extract_all(line, F.lit(SENTENCE), 0)))

    pieces = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(key.alias("key"), F.flatten(cut(text_col)).alias("pieces"))
    hashes = F.transform("pieces", lambda piece: F.xxhash64(F.rtrim(piece, F.lit(" \t\r"))))
    counts = F.arrow_udf(_word_counts, "array<int>")("pieces")
    texts = stored(pieces.select("key", hashes.alias("hashes"), counts.alias("words")), "document-pieces")

    @F.arrow_udf("array<bigint>")
    def runs(hashes: pa.Array, words: pa.Array) -> pa.Array:
        rows = zip(hashes.to_pylist(), words.to_pylist(), strict=True)
        return pa.array([list(rare_runs(h, w, min_words).values()) for h, w in rows], pa.list_(pa.int64()))

    held = texts.select("key", F.explode(F.array_distinct(runs("hashes", "words"))).alias("run"))
    # Each run goes to one place once, where its holders stand in order behind the first.
    rising = Window.partitionBy("run").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    pairs = held.select("key", F.first("key").over(rising).alias("earlier")).where("earlier != key").distinct()
    pairs = stored(pairs, "overlapping-documents")
    paired = marks_of(pairs.select(F.xxhash64("key")).union(pairs.select(F.xxhash64("earlier"))))
    one = texts.where(may_hold(paired, F.xxhash64("key"))).dropDuplicates(["key"])
    pairs = pairs.join(one, "key").join(one.select(F.col("key").alias("earlier"), F.col("hashes").alias("others")), "earlier")

    @F.arrow_udf("array<struct<start:int,end:int>>")
    def copied(others: pa.Array, hashes: pa.Array, words: pa.Array) -> pa.Array:
        rows = zip(others.to_pylist(), hashes.to_pylist(), words.to_pylist(), strict=True)
        blocks = [[{"start": a, "end": b} for a, b in copied_blocks(o, h, w, min_words)] for o, h, w in rows]
        return pa.array(blocks, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    blocks = pairs.select("key", F.explode(copied("others", "hashes", "words")).alias("block"))
    blocks = stored(blocks.groupBy("key").agg(F.sort_array(F.collect_set("block")).alias("_blocks")), "copied-blocks")
    kept = [c for c in docs.columns if c.lower() != "n_deleted_lines"]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(text_col).alias("text"), key.alias("key"))
    # Only texts that may change are shuffled and sent to Python.
    changes = may_hold(marks_of(blocks.select(F.xxhash64("key"))), F.xxhash64("key"))
    found = rows.where(changes).join(blocks, "key", "left")
    rest = F.arrow_udf(_without, "struct<text:string,n:int>")(F.when(F.col("_blocks").isNotNull(), cut("text")), F.col("_blocks"))
    found = found.select("row", rest.alias("rest")).unionByName(rows.where(~changes).select("row"), allowMissingColumns=True)
    return found.select(
        *(F.coalesce("rest.text", F.col("row")[c]).alias(c) if c == text_col else F.col("row")[c].alias(c) for c in kept),
        F.coalesce("rest.n", F.lit(0)).alias("n_deleted_lines"),
    )

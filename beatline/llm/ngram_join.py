"""Exact Jaccard join of documents on word n-grams, with PartEnum signatures.

Two sets with a Jaccard similarity of at least p percent have sizes within
that ratio and differ in at most k elements, where k follows from the sizes.
Sizes are therefore cut into bands, and for each band the hash domain is cut
into more than k partitions: similar sets then agree completely on at least
one partition. A set's signatures are the hashes of its partitions. Only sets
that share a signature are compared, and no similar pair can be missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.llm.graph import connected_components
from beatline.llm.marks import marked, marks_of
from beatline.llm.scan import LOWER_CASE, mixed, shingles, text_slices, words_of
from beatline.llm.storage import ready_for_texts, stored

#: Enough to tell sets of up to about 2000 shingles apart without reading their texts.
PARITY_BITS = 1024
#: Sets whose signatures, some hundreds for each, are sorted in one task.
PART_SETS = 4000
_SUMMARY = "struct<n_shingles:bigint,key_a:bigint,key_b:bigint,parity:array<bigint>>"


def size_bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The largest set size, the allowed difference and the partitions of each size band.

    There are a few more partitions than differences, since a partition in
    which a set has no element at all tells nothing.
    """
    top, allowed, parts = [], [], []
    low = 1
    while low < 1 << 40:
        high = 100 * low // percent
        k = 2 * (100 - percent) * high // (100 + percent)
        per_part = (percent / 100) ** 2 * high / (k + 1)
        top.append(high)
        allowed.append(k)
        parts.append(int(np.ceil((k + 1) / max(0.2, 1 - 1.5 * np.exp(-per_part)))))
        low = high + 1
    return np.array(top), np.array(allowed), np.array(parts)


def shingle_sets(texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending within a text."""
    value, text = shingles(words_of(texts, fold=LOWER_CASE), size)
    bounds = np.searchsorted(text, np.arange(len(texts.starts) + 1))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        value[a:b].sort()
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[new], text[new]


def band_signatures(value: np.ndarray, text: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each set for its own size band and the next one, and the text of each."""
    top, allowed, parts = size_bands(percent)
    own = np.searchsorted(top, sizes)
    running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(value, 3))))
    found, owner = [], []
    for band in (own, own + 1):
        k, m = allowed[band], np.where((allowed[band] > 0) & (sizes > 0), parts[band], 0)
        first = np.concatenate(([0], np.cumsum(m)))
        used = m[text] > 0
        part = first[text] + ((value >> np.uint64(32)) * m[text].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        held = np.bincount(part[used], minlength=first[-1])
        of = np.repeat(np.arange(len(m)), m)
        # Sets that have no partition here still advance the running sum.
        begin = np.searchsorted(text, of) + np.concatenate(([0], np.cumsum(held)))[:-1] - np.concatenate(([0], np.cumsum(held)))[first[of]]
        total = running[begin + held] - running[begin]
        place = np.arange(first[-1]) - first[of]
        signature = mixed(total + mixed(band[of].astype(np.uint64) * np.uint64(1 << 32) + place.astype(np.uint64), 4), 5)
        # Without its empty partitions a set must still have more than k; else those count as well.
        full = np.add.reduceat(np.append(held > 0, False), np.minimum(first[:-1], first[-1])) if first[-1] else np.zeros(len(m))
        keep = (held > 0) | (full <= k)[of]
        found.append(signature[keep])
        owner.append(of[keep])
    return np.concatenate(found), np.concatenate(owner)


def _summaries(size: int):
    def summarise(column: pa.Array) -> pa.Array:
        out = [[], [], [], []]
        for texts in text_slices(column):
            value, text = shingle_sets(texts, size)
            n = len(texts.starts)
            counts = np.bincount(text, minlength=n)
            ends = np.cumsum(counts)
            out[0].append(counts)
            for k in (1, 2):
                run = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(value, k))))
                out[k].append((run[ends] - run[ends - counts]).view(np.int64))
            bit = (mixed(value, 6) % np.uint64(PARITY_BITS)).astype(np.int64)
            odd = np.bincount(text * PARITY_BITS + bit, minlength=n * PARITY_BITS).astype(np.uint8) & 1
            out[3].append(np.packbits(odd).view(np.int64))
        n, a, b, parity = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in out)
        words = PARITY_BITS // 64
        lists = pa.ListArray.from_arrays(np.arange(0, len(parity) + 1, words, dtype=np.int32), pa.array(parity))
        return pa.StructArray.from_arrays([pa.array(n), pa.array(a), pa.array(b), lists], ["n_shingles", "key_a", "key_b", "parity"])

    return F.arrow_udf(summarise, _SUMMARY)


def _signatures(size: int, percent: int, wanted: Broadcast):
    """Signatures of texts whose hashed ids are marked as wanted; none for others."""

    def enumerate_parts(column: pa.Array, ids: pa.Array) -> pa.Array:
        found, counts = [], []
        column = pc.if_else(pa.array(marked(wanted.value, ids.to_numpy().view(np.uint64))), column, None)
        for texts in text_slices(column):
            value, text = shingle_sets(texts, size)
            n = len(texts.starts)
            signature, owner = band_signatures(value, text, np.bincount(text, minlength=n), percent)
            found.append(signature[np.argsort(owner, kind="stable")])
            counts.append(np.bincount(owner, minlength=n))
        ends = np.concatenate([[0], *counts]).cumsum()
        flat = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
        return pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(flat))

    return F.arrow_udf(enumerate_parts, "array<bigint>")


def _shared(size: int):
    def count(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(text_slices(left, 0), text_slices(right, 0), strict=True):
            out.append(len(np.intersect1d(shingle_sets(a, size)[0], shingle_sets(b, size)[0], assume_unique=True)))
        return pa.array(out, pa.int64())

    return F.arrow_udf(count, "bigint")


def _flipped(a: list[Column], b: list[Column]) -> Column:
    """Parity bits in which two sets differ: at most as many as the elements in which they do."""
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(a, b, strict=True)), F.lit(0))


def _close(n_a: Column, n_b: Column, flipped: Column, percent: int) -> Column:
    """What similar sets always meet, by their sizes and parity bits alone."""
    most = F.floor((100 - percent) * (n_a + n_b) / (100 + percent))
    return (F.abs(n_a - n_b) <= most) & (flipped <= most)


def _outlines(classes: DataFrame, name: str, carried: int) -> DataFrame:
    """A struct ``name`` for each class: its id, size and parity bits, folded onto ``carried`` numbers."""
    folds = []
    for i in range(carried):
        folded = F.col("parity")[i]
        for j in range(i + carried, PARITY_BITS // 64, carried):
            folded = folded.bitwiseXOR(F.col("parity")[j])
        folds.append(folded.alias(f"bits_{i}"))
    return classes.select(F.struct("first_id", F.col("n_shingles").cast("int").alias("n"), *folds).alias(name))


def _candidates(pairs: DataFrame, percent: int, carried: int) -> DataFrame:
    """Distinct id pairs ``a < b`` of the structs ``one`` and ``other`` that may be similar."""
    bits = [[F.col(f"{side}.bits_{i}") for i in range(carried)] for side in ("one", "other")]
    near = _close(F.col("one.n"), F.col("other.n"), _flipped(*bits), percent)
    return (
        pairs.where((F.col("one.first_id") < F.col("other.first_id")) & near)
        .select(F.col("one.first_id").alias("a"), F.col("other.first_id").alias("b"))
        .distinct()
    )


def _similar(pairs: DataFrame, docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose shingle sets are similar enough, counted exactly."""
    size = classes.select("first_id", "n_shingles", "parity")
    for end in "ab":
        pairs = pairs.join(size.select(*(F.col(c).alias(f"{c}_{end}") for c in size.columns)), F.col(end) == F.col(f"first_id_{end}"))
    bits = [[F.col(f"parity_{end}")[i] for i in range(PARITY_BITS // 64)] for end in "ab"]
    near = _close(F.col("n_shingles_a"), F.col("n_shingles_b"), _flipped(*bits), percent)
    pairs = stored(pairs.where(near).select("a", "b", "n_shingles_a", "n_shingles_b"), "candidate-pairs")
    for end in "ba":
        pairs = pairs.join(docs.select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}")), end)
    shared = _shared(words).asNondeterministic()(F.col("text_a"), F.col("text_b"))
    counted = pairs.select("a", "b", (F.col("n_shingles_a") + F.col("n_shingles_b")).alias("sizes"), shared.alias("shared"))
    return counted.where(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared"))).select("a", "b")


def class_groups(docs: DataFrame, classes: DataFrame, words: int, percent: int, carried: int = 8) -> DataFrame:
    """``node`` and ``component`` of the class representatives that are similar to another one.

    Every set is first compared with the smallest id under each of its
    signatures, which already joins most of a large group. After that, sets
    under a signature are compared in pairs only where they are still in
    different groups: any other link would join nothing new.
    """
    # Whatever else these marks let through has no class and falls out of the join below.
    wanted = docs.sparkSession.sparkContext.broadcast(marks_of(classes.select(F.xxhash64("first_id"))))
    signatures = _signatures(words, percent, wanted)("text", F.xxhash64("doc_id"))
    signed = docs.select("doc_id", F.explode(signatures).alias("signature"))
    # Most signatures belong to one set alone. One shuffle tells, and only the others go on.
    # Its parts are small, since each is sorted in memory.
    signed = signed.repartition(classes.count() // PART_SETS + 1, "signature")
    rising = Window.partitionBy("signature").orderBy("doc_id")
    low, following = F.first("doc_id").over(rising.rowsBetween(Window.unboundedPreceding, 0)), F.lead("doc_id").over(rising)
    shared = signed.select("signature", "doc_id", low.alias("low_id"), following.alias("next_id")).where("low_id < doc_id or next_id > doc_id")
    other = _outlines(classes, "other", carried)
    shared = stored(shared.drop("next_id").join(other, F.col("doc_id") == F.col("other.first_id")).drop("doc_id"), "shared-signatures")
    near_first = shared.join(_outlines(classes, "one", carried), F.col("low_id") == F.col("one.first_id"))
    links = _similar(_candidates(near_first, percent, carried), docs, classes, words, percent)
    groups = stored(connected_components(links), "first-groups")

    placed = shared.select("signature", "other").join(groups, F.col("other.first_id") == F.col("node"), "left")
    placed = placed.select("signature", "other", F.coalesce("component", "other.first_id").alias("group"))
    split = placed.groupBy("signature").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    placed = stored(placed.join(split.select("signature"), "signature", "left_semi"), "split-signatures")
    ones = placed.select("signature", F.col("other").alias("one"), F.col("group").alias("one_group"))
    apart = ones.join(placed, "signature").where("one_group != group")
    links = _similar(_candidates(apart, percent, carried), docs, classes, words, percent)
    return connected_components(links.union(groups.select("component", "node")))


def jaccard_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80, carried: int = 8
) -> DataFrame:
    """Group documents whose word shingle sets are similar, directly or through others.

    Two documents link when ``100 * intersection >= percent * union`` of
    their sets of distinct ``words``-word runs (A-Z in lower case, words parted
    by ASCII white space). Returns ``doc_id``, ``n_shingles`` and
    ``component_id`` (the smallest id reachable by links, the document's own
    included), one row for each input row.

    ``carried`` (1, 2, 4, 8 or 16) is how many 64-bit numbers go with each signature
    to rule out pairs early: more of them shuffle more and compare less. The
    result is the same.

    Null and blank texts have no shingles and link with nothing. A text
    shorter than ``words`` words has one shingle, the whole of it. Documents
    with equal sets form a class and are compared through its smallest id.
    Rows that repeat an id count as one document, so their links are joined.
    Rows with a null id keep their row with a null component. Other columns
    are ignored, and an empty table gives an empty result.
    """
    ready_for_texts(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sets = stored(docs.select("doc_id", _summaries(words)("text").alias("s")).select("doc_id", "s.*"), "shingle-sets")
    same = ["n_shingles", "key_a", "key_b"]
    classes = stored(
        sets.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("first_id"), F.first("parity").alias("parity")),
        "shingle-classes",
    )
    groups = class_groups(docs, classes, words, percent, carried)
    labelled = classes.join(groups, classes.first_id == groups.node, "left").select(
        *same, F.coalesce("component", "first_id").alias("component")
    )
    return sets.join(labelled, same, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )

"""Remove every long string that occurs more than once, byte by byte, with a sparse suffix array.

A suffix array of all positions would need far more room than the texts.
Instead, every string of the given length picks an anchor near its start: the
position where a hash of the next bytes is smallest. Equal strings pick the
same one, so sorting the suffixes at anchors finds all of them. Suffixes that
agree on the bytes behind the anchor which every such string holds (its core)
meet in one task. There they are sorted by what follows the core, and by what
stands before the anchor, read backwards. Sorting is deep-shallow: a multikey
quicksort for the first bytes, then blind tries for groups that agree on more.
Neighbours' common prefixes then tell how far each anchor's repeats reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.llm.marks import bits_for, marked, marks_of
from beatline.llm.scan import mixed, text_slices
from beatline.llm.storage import stored
from beatline.session import ship_package

#: Text that is hashed at once.
BLOCK_BYTES = 1 << 18
#: Bits for a position within a block.
PLACE_BITS = 20
#: The smallest hash of so many bytes makes a position an anchor.
GRAM = 32
#: Bytes that multikey quicksort looks at, eight at a time.
SHALLOW = 16
#: Suffixes that a task sorts at once, and the largest group that is sorted.
TASK_SUFFIXES = 20_000

_BASE = 0x9E3779B97F4A7C15 | 1
_FACTOR = np.uint64(0xBF58476D1CE4E5B9)
_CODES = mixed(np.arange(256, dtype=np.uint64), 11)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse."""
    size = 1 << PLACE_BITS
    return tuple(
        np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(size, base, np.uint64)))) for base in (_BASE, pow(_BASE, -1, 1 << 64))
    )


@dataclass(frozen=True)
class Lengths:
    """How a string of ``whole`` bytes is divided around its anchor."""

    whole: int

    @property
    def reach(self) -> int:
        """The anchor is one of so many first bytes."""
        return self.whole // 2

    @property
    def core(self) -> int:
        """So many bytes from the anchor on are in every string that picks it."""
        return self.whole - self.reach + 1

    @property
    def around(self) -> int:
        """So many bytes of a string are outside its core, on both sides together."""
        return self.reach - 1


@dataclass
class Anchors:
    """Anchors of some texts: where they are, and hashes of the core and of the bytes around it."""

    text: np.ndarray
    place: np.ndarray
    key: np.ndarray
    context: np.ndarray
    left: np.ndarray  # first byte before the core that matters, within data
    at: np.ndarray  # the anchor, within data
    right: np.ndarray  # end of the last byte behind the core that matters, within data
    data: np.ndarray


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` values in a row."""
    rows = np.full(-(-len(values) // size) * size, np.iinfo(np.uint64).max, np.uint64)
    rows[: len(values)] = values
    rows = rows.reshape(-1, size)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - size + 1], ahead[size - 1 : len(values)])


def _anchors(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lengths: Lengths) -> tuple[np.ndarray, np.ndarray]:
    """The texts and places of all anchors, and running hash sums over the data."""
    powers, inverse = _powers()
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODES[data] * powers[: len(data)])))
    if len(data) < lengths.whole:
        return np.zeros(0, np.int64), sums
    gram = min(GRAM, lengths.core)
    hashes = mixed((sums[gram:] - sums[:-gram]) * inverse[: len(sums) - gram])
    low = np.uint64((1 << PLACE_BITS) - 1)
    # The place in the low bits makes the first of equal hashes the smallest.
    least = _least(hashes & ~low | np.arange(len(hashes), dtype=np.uint64), lengths.reach)
    first = np.arange(len(data) - lengths.whole + 1)
    fits = first + lengths.whole <= np.repeat(ends, ends - starts)[: len(first)]
    at = (least[: len(first)][fits] & low).astype(np.int64)
    return at[np.diff(at, prepend=-1) != 0], sums


def anchors(column: pa.Array, lengths: Lengths) -> Iterator[Anchors]:
    """All anchors of a text column. Long texts are read in parts that overlap."""
    _, inverse = _powers()
    for texts in text_slices(column, BLOCK_BYTES):
        size = len(texts.data)
        long = size > 2 * BLOCK_BYTES
        for begin in range(0, size, BLOCK_BYTES) if long else [0]:
            end = min(size, begin + BLOCK_BYTES) if long else size
            low, high = (max(0, begin - 2 * lengths.whole), min(size, end + 2 * lengths.whole)) if long else (0, size)
            starts, ends = (np.array([0]), np.array([high - low])) if long else (texts.starts, texts.ends)
            data = texts.data[low:high]
            at, sums = _anchors(data, starts, ends, lengths)
            at = at[(at >= begin - low) & (at < end - low)]
            text = np.searchsorted(ends, at, side="right")
            left = np.maximum(starts[text], at - lengths.around)
            behind = at + lengths.core
            right = np.minimum(ends[text], behind + lengths.around)
            parts = [(sums[b] - sums[a]) * inverse[a] for a, b in ((left, at), (behind, right))]
            context = mixed(parts[0] + (at - left).astype(np.uint64), 1) * _FACTOR + mixed(parts[1] + (right - behind).astype(np.uint64), 2)
            yield Anchors(
                texts.first + text, at - starts[text] + low, mixed((sums[behind] - sums[at]) * inverse[at], 3), mixed(context), left, at, right, data
            )


def common_length(a: bytes, b: bytes) -> int:
    """How many first bytes two strings share."""
    size = min(len(a), len(b))
    return size - ((int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])).bit_length() + 7) // 8


def blind_trie_order(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """Sort strings that share a long prefix: their order, and what each shares with the one before it.

    A node holds only the length at which its strings part and a branch for
    each next byte. A new string goes down by these bytes alone to some leaf,
    and one comparison with that leaf tells where it belongs.
    """
    # A node is [length, branches]; a leaf is the list of equal strings.
    same: dict[bytes, list[int]] = {}
    for i, string in enumerate(strings):
        same.setdefault(string, []).append(i)
    root = None
    for string, leaf in same.items():
        if root is None:
            root = leaf
            continue
        node = root
        while isinstance(node, tuple):
            depth, branches = node
            node = branches.get(string[depth] if depth < len(string) else -1) or next(iter(branches.values()))
        other = strings[node[0]]
        shared = common_length(string, other)
        above, node = None, root
        while isinstance(node, tuple) and node[0] < shared:
            above, node = node, node[1][string[node[0]]]
        step = string[shared] if shared < len(string) else -1
        if isinstance(node, tuple) and node[0] == shared:
            node[1][step] = leaf
            continue
        new = (shared, {step: leaf, other[shared] if shared < len(other) else -1: node})
        if above is None:
            root = new
        else:
            above[1][string[above[0]]] = new
    order: list[int] = []
    lengths: list[int] = []
    open_nodes = [(root, 0)]
    while open_nodes:
        node, shared = open_nodes.pop()
        if isinstance(node, tuple):
            depth, branches = node
            steps = sorted(branches)
            open_nodes += [(branches[step], depth if step != steps[0] else shared) for step in reversed(steps)]
        else:
            order += node
            lengths += [shared] + [len(strings[node[0]])] * (len(node) - 1)
    return order, lengths


def deep_shallow_order(groups: np.ndarray, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sort strings within their groups: the order, and what each shares with the one before it (-1: another group)."""
    size = len(strings)
    head = np.frombuffer(b"".join(s[:SHALLOW].ljust(SHALLOW, b"\0") for s in strings), ">u8").reshape(size, -1).astype(np.uint64)
    order = np.argsort(groups, kind="stable")
    tied = np.concatenate(([0], np.cumsum(np.diff(groups[order]) != 0))) if size else groups
    for step in range(SHALLOW // 8):
        # Only strings that are still tied are compared further.
        counts = np.bincount(tied)
        place = np.flatnonzero(counts[tied] > 1)
        rows = order[place]
        order[place] = rows[np.lexsort((head[rows, step], tied[place]))]
        new = np.concatenate(([False], (np.diff(tied) != 0) | (np.diff(head[order, step]) != 0)))
        tied = np.cumsum(new)
    shared = np.full(size, -1)
    edges = [*np.flatnonzero(np.diff(tied, prepend=-1)).tolist(), size]
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        if b - a > 1:
            rows = order[a:b]
            inner, lengths = blind_trie_order([strings[i] for i in rows.tolist()])
            order[a:b], shared[a:b] = rows[inner], lengths
        if a and groups[order[a]] == groups[order[a - 1]]:
            shared[a] = common_length(strings[order[a - 1]], strings[order[a]])
        else:
            shared[a] = -1
    return order, shared


def repeated_reach(groups: np.ndarray, left: list[bytes], right: list[bytes], copies: np.ndarray, around: int) -> tuple[np.ndarray, np.ndarray]:
    """How far repeated strings reach to the left and to the right of each core; -1 without any.

    ``groups`` tells equal cores. A string with ``k`` bytes before its core
    and ``around - k`` behind it is repeated if another core of the group has
    the same ones, or if the whole context stands there in several ``copies``.
    """
    before, after = (deep_shallow_order(groups, side) for side in ([s[::-1] for s in left], right))
    n_left, n_right = (np.array([len(s) for s in side], np.int64) for side in (left, right))
    furthest = np.full((2, len(groups)), -1)
    for k in range(around + 1):
        classes = np.zeros((2, len(groups)), np.int64)
        for side, ((order, shared), need) in enumerate(((before, k), (after, around - k))):
            classes[side, order] = np.cumsum(shared < need)
        fits = np.flatnonzero((n_left >= k) & (n_right >= around - k))
        _, same, count = np.unique(classes[0, fits] * (len(groups) + 1) + classes[1, fits], return_inverse=True, return_counts=True)
        found = fits[(count[same] > 1) | (copies[fits] > 1)]
        furthest[0, found] = k
        furthest[1, found] = np.maximum(furthest[1, found], around - k)
    return furthest[0], furthest[1]


_REACH = "key bigint, context bigint, before bigint, after bigint"


def _sorted_reach(contexts: DataFrame, lengths: Lengths) -> DataFrame:
    """``repeated_reach`` of contexts, many groups at a time."""

    def reach(rows: pa.Table) -> pa.Table:
        keys, copies = rows["key"].to_numpy(), rows["copies"].to_numpy()
        before, after = (np.array(pc.binary_length(rows[c]), np.int64) for c in ("left", "right"))
        _, group, size = np.unique(keys, return_inverse=True, return_counts=True)
        # A core with one context is repeated only as a whole.
        before[(size[group] == 1) & (copies == 1)] = -1
        several = np.flatnonzero(size[group] > 1)
        if len(several):
            left, right = (rows[c].take(pa.array(several)).to_pylist() for c in ("left", "right"))
            before[several], after[several] = repeated_reach(keys[several], left, right, copies[several], lengths.around)
        found = pa.table({"key": rows["key"], "context": rows["context"], "before": before, "after": after})
        return found.filter(pa.array(before >= 0))

    return contexts.groupBy("bucket").applyInArrow(reach, _REACH)


def _counted_reach(contexts: DataFrame, lengths: Lengths) -> DataFrame:
    """The same for groups that are too large for one task: each string is hashed and counted by itself."""
    around = lengths.around
    strings = contexts.select("key", "context", "copies", "left", "right", F.explode(F.sequence(F.lit(0), F.lit(around))).alias("before"))
    strings = strings.where((F.length("left") >= F.col("before")) & (F.length("right") >= around - F.col("before")))
    parts = [F.expr("substring(left, length(left) - before + 1, before)"), F.expr(f"substring(right, 1, {around} - before)")]
    strings = strings.select("key", "context", "copies", "before", F.xxhash64("key", "before", *parts).alias("string"))
    repeated = strings.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
    found = strings.join(repeated, "string").groupBy("key", "context")
    return found.agg(F.max("before").cast("long").alias("before"), (around - F.min("before")).cast("long").alias("after"))


def repeated_spans(docs: DataFrame, lengths: Lengths, most_sorted: int = TASK_SUFFIXES) -> DataFrame:
    """``row_a, row_b, spans``: what to remove from each text; ``docs`` has ``row_a, row_b, text``."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in anchors(batch["text"], lengths):
                yield pa.RecordBatch.from_pydict({"key": found.key.view(np.int64)})

    shared = docs.select("text").mapInArrow(keys, "key bigint").groupBy("key").count().where("count > 1").select("key")
    shared = stored(shared, "shared-cores")
    marks = docs.sparkSession.sparkContext.broadcast(marks_of(shared, bits_for(shared.count())))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in anchors(batch["text"], lengths):
                picked = np.flatnonzero(marked(marks.value, found.key))
                data, at = found.data.tobytes(), found.at[picked]
                left = [data[a:b] for a, b in zip(found.left[picked].tolist(), at.tolist(), strict=True)]
                right = [data[a:b] for a, b in zip((at + lengths.core).tolist(), found.right[picked].tolist(), strict=True)]
                hashes = {"key": found.key[picked].view(np.int64), "context": found.context[picked].view(np.int64)}
                yield pa.RecordBatch.from_pydict({**hashes, "left": pa.array(left, pa.binary()), "right": pa.array(right, pa.binary())})

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [batch[c].to_numpy() for c in ("row_a", "row_b")]
            for found in anchors(batch["text"], lengths):
                picked = np.flatnonzero(marked(marks.value, found.key))
                columns = {c: row[found.text[picked]] for c, row in zip(("row_a", "row_b"), rows, strict=True)}
                hashes = {"key": found.key[picked].view(np.int64), "context": found.context[picked].view(np.int64)}
                yield pa.RecordBatch.from_pydict({**columns, **hashes, "place": found.place[picked]})

    contexts = docs.select("text").mapInArrow(surroundings, "key bigint, context bigint, left binary, right binary")
    contexts = stored(contexts.groupBy("key", "context", "left", "right").agg(F.count("*").alias("copies")), "contexts")
    # So few groups are this large that their keys fit in every task.
    large = F.broadcast(contexts.groupBy("key").count().where(F.col("count") > most_sorted).select("key"))
    buckets = F.lit(shared.count() // (TASK_SUFFIXES // 4) + 1)
    small = contexts.join(large, "key", "left_anti").withColumn("bucket", F.pmod("key", buckets))
    reach = _sorted_reach(small, lengths).union(_counted_reach(contexts.join(large, "key", "left_semi"), lengths))
    reach = stored(reach, "repeated-reach")

    found = docs.mapInArrow(places, "row_a bigint, row_b bigint, key bigint, context bigint, place bigint").join(reach, ["key", "context"])
    span = F.struct((F.col("place") - F.col("before")).alias("start"), (F.col("place") + lengths.core + F.col("after")).alias("end"))
    return found.groupBy("row_a", "row_b").agg(F.collect_set(span).alias("spans"))


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The bytes outside the spans, and the spans joined where they touch."""
    kept, joined = [], []
    for text, found in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist(), strict=True):
        text, rest, at, runs = text or b"", [], 0, []
        for start, end in sorted((s["start"], s["end"]) for s in found or []):
            if runs and start <= runs[-1]["end"]:
                runs[-1]["end"] = max(end, runs[-1]["end"])
            else:
                runs.append({"start": start, "end": end})
        for run in runs:
            rest.append(text[at : run["start"]])
            at = run["end"]
        kept.append(b"".join([*rest, text[at:]]))
        joined.append(runs)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(joined, pa.list_(span))], ["kept", "removed"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, most_sorted: int = TASK_SUFFIXES) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers, wherever it stands.

    A string is repeated if it also starts elsewhere, in the same text or in
    another one; both may overlap. All copies go, the first one too. Strings
    never cross from one text to the next.

    Adds ``kept`` (the remaining bytes, which may begin or end within a
    character) and ``removed`` (start and end of each removed run, in bytes)
    to every row; columns of these names are replaced. Null texts count as
    empty. Repeated rows are copies of each other like any other texts, with
    or without an id. An empty table gives an empty result. Groups of more
    than ``most_sorted`` suffixes with equal cores are counted, not sorted,
    with the same result.
    """
    ship_package(docs.sparkSession)
    rows = [F.xxhash64(id_col, text_col).alias("row_a"), F.xxhash64(F.lit(1), id_col, text_col).alias("row_b")]
    texts = docs.select(*rows, F.col(text_col).alias("text"))
    spans = repeated_spans(texts, Lengths(length), most_sorted)
    names = [c for c in docs.columns if c.lower() not in ("kept", "removed")]
    whole = docs.select(F.struct(*names).alias("row"), F.col(text_col).alias("text"), *rows).join(spans, ["row_a", "row_b"], "left")
    cut = F.arrow_udf(_cut, "struct<kept:binary,removed:array<struct<start:bigint,end:bigint>>>")("text", "spans")
    return whole.select("row", cut.alias("cut")).select("row.*", "cut.kept", "cut.removed")

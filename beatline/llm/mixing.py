"""Interleave sources so that each keeps its target share at every point.

Every source's documents form blocks, and every slot of the mix takes one. By
the exact shares, a source's k-th block is under way from the slot at which
k - 1 of its blocks are due until the one at which k are. Giving each slot to
the block under way that is due first keeps every source within one block of
its share throughout (Pfair scheduling). When a source runs out, the others
take over its share in proportion to theirs.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from beatline.llm.storage import stored

BLOCK_ROWS = 50
ROUND_SLOTS = 100
#: Rows of a source that one task puts in order.
SHUFFLE_ROWS = 10_000


def _smoothed(n: Column) -> Column:
    """Default share: the square root of a source's size, which lifts small sources."""
    return F.sqrt(n)


def _windows(sizes: np.ndarray, weights: np.ndarray, place: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first slot of each block, and the slot before which it is due."""
    # Time runs so that a source has had weight * time blocks, until it ends.
    ends = sizes / weights
    order = np.argsort(ends, kind="stable")
    active = weights.sum() - np.cumsum(weights[order])
    active[-1] = 0
    times = np.append(0, ends[order])
    slots = np.append(0, np.cumsum(sizes[order]) + ends[order] * active)
    release = np.interp(turn / weights[place], times, slots)
    due = np.interp((turn + 1) / weights[place], times, slots)
    # Whole numbers stay whole in spite of rounding errors.
    slack = 1e-9 + 1e-13 * len(place)
    return np.floor(release + slack).astype(np.int64), np.ceil(due - slack).astype(np.int64)


def slot_order(sizes: list[int], weights: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """For each slot, the place of its source in the lists and how many blocks that has had before."""
    sizes, weights = np.array(sizes, np.int64), np.array(weights, float)
    place = np.repeat(np.arange(len(sizes)), sizes)
    turn = np.arange(len(place)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    if not len(place):
        return place, turn
    release, due = _windows(sizes, weights, place, turn)
    by_release = np.argsort(release, kind="stable")
    # Views hand out one number at a time, which takes less memory than lists.
    opens, blocks, dues = memoryview(release[by_release]), memoryview(by_release), memoryview(due[by_release])
    order = np.empty(len(place), np.int64)
    ready: list[tuple[int, int]] = []
    at = 0
    for slot in range(len(order)):
        while at < len(order) and (opens[at] <= slot or not ready):
            heappush(ready, (dues[at], blocks[at]))
            at += 1
        order[slot] = heappop(ready)[1]
    return place[order], turn[order]


def schedule(sources: DataFrame, round_slots: int = ROUND_SLOTS) -> DataFrame:
    """The round and slot of every block of every source.

    ``sources`` has ``source``, ``n_blocks`` and ``quota``, its weight on any
    scale. Sources without a weight follow the others, in proportion to their
    sizes. Each slot depends on those before it, so the driver deals them
    out; it holds a few numbers per block, not per row.
    """
    rows = sorted(sources.select("source", "n_blocks", "quota").collect(), key=lambda r: (r.source is not None, r.source))
    weighted = [r for r in rows if r.quota > 0]
    others = [r for r in rows if not r.quota > 0]
    first = slot_order([r.n_blocks for r in weighted], [r.quota for r in weighted])
    last = slot_order([r.n_blocks for r in others], [r.n_blocks for r in others])
    place, block = np.concatenate([first[0], last[0] + len(weighted)]), np.concatenate([first[1], last[1]])
    slot = np.arange(len(place))
    columns = {"place": place, "block": block, "round": slot // round_slots, "slot": slot % round_slots}
    spark = sources.sparkSession
    dealt = spark.createDataFrame(pa.table({name: pa.array(values.astype(np.int32)) for name, values in columns.items()}))
    names = StructType([StructField("place", IntegerType()), StructField("source", sources.schema["source"].dataType)])
    named = spark.createDataFrame([(i, r.source) for i, r in enumerate(weighted + others)], names)
    return dealt.join(F.broadcast(named), "place").select("source", "block", "round", "slot")


def _in_blocks(docs: DataFrame, id_col: str, source_col: str, sizes: DataFrame, block_rows: int) -> DataFrame:
    """Add ``_block``: each source's rows in a shuffled order, cut after every ``block_rows``.

    Hashes deal a source's rows to piles. The piles follow each other, so a
    row's place is its place in the pile after the sizes of those before, and
    no task has to order a whole source.
    """
    key, piles = F.col(source_col), F.ceil(F.col("_n") / SHUFFLE_ROWS)
    rows = docs.join(sizes, key.eqNullSafe(F.col("_source"))).withColumn("_pile", F.pmod(F.xxhash64(id_col), piles))
    before = Window.partitionBy("_of").orderBy("_nr").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(F.col("_source").alias("_of"), F.col("_pile").alias("_nr"))
        .agg(F.count("*").alias("_size"))
        .select("_of", "_nr", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    )
    order = Window.partitionBy("_source", "_pile").orderBy(F.xxhash64(id_col, F.lit(1)), id_col)
    placed = rows.withColumn("_place", F.row_number().over(order) - 1)
    # One row for thousands of documents: sent to every task, so that these aren't shuffled again.
    placed = placed.join(F.broadcast(starts), F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_pile") == F.col("_nr")))
    return placed.withColumn("_block", F.floor((F.col("_before") + F.col("_place")) / block_rows))


def mixed_rows(docs: DataFrame, targets: dict[str, float] | None = None, id_col: str = "doc_id", source_col: str = "source", block_rows: int = BLOCK_ROWS, round_slots: int = ROUND_SLOTS) -> DataFrame:
    """Add ``mix_round`` and ``mix_slot``, the place of each row in the mix.

    ``targets`` gives the wanted share of each source, on any scale; without
    it shares follow the square root of the sources' sizes. Every row stays
    and is used once. Sources without a target come after those that have
    one; null is a source of its own. A round has ``round_slots`` slots, the
    last one maybe fewer. A source is shuffled by a hash of the ids and cut
    into blocks of exactly ``block_rows`` rows, but for its last one. Rows in
    one slot come in any order, such as by id. Columns with the names of the
    new ones are replaced.
    """
    counts = stored(docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n")), "source-sizes")
    if targets is None:
        share = _smoothed(F.col("n"))
    elif targets:
        share = F.coalesce(F.create_map(*(F.lit(x) for pair in targets.items() for x in pair))[F.col("source")].cast("double"), F.lit(0.0))
    else:
        raise ValueError("targets is empty")
    sources = counts.select(
        "source",
        F.ceil(F.col("n") / block_rows).cast("int").alias("n_blocks"),
        share.alias("quota"),
    )
    plan = stored(schedule(sources, round_slots), "mix-schedule")
    kept = [c for c in docs.columns if c.lower() not in ("mix_round", "mix_slot")]
    sizes = counts.select(F.col("source").alias("_source"), F.col("n").alias("_n"))
    rows = _in_blocks(docs.select(*kept), id_col, source_col, sizes, block_rows)
    plan = plan.select(F.col("source").alias("_from"), F.col("block").alias("_at"), F.col("round").alias("mix_round"), F.col("slot").alias("mix_slot"))
    return rows.join(plan, F.col("_source").eqNullSafe(F.col("_from")) & (F.col("_block") == F.col("_at"))).select(*kept, "mix_round", "mix_slot")

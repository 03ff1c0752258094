"""Exact k-nearest-neighbour search and regression.

Queries are hashed into blocks and reference rows into chunks; each
(group, block, chunk) cell meets in one ``cogroup`` task, which computes the
distances of that block against that chunk with NumPy and emits only each
query's best ``k`` candidates. A window then merges the per-chunk candidates
into the final top ``k``. No task holds more than one block and one chunk,
no all-pairs rows are ever materialised, and the result is exact: the global
top ``k`` is contained in the union of the per-chunk top ``k``.

Order is total: distance rounded to 9 decimals, then the neighbour's
(feed, police_district, event_date). Several distance orders p are served
by one pass over the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from beatline.session import ship_package

KEY = ["feed", "police_district", "event_date"]
ROUND_SCALE = 1e9
PAIR_BUDGET = 1 << 22

_CANDIDATES = StructType(
    [
        StructField("g", IntegerType()),
        StructField("q_feed", StringType()),
        StructField("q_district", StringType()),
        StructField("q_date", DateType()),
        StructField("q_label", DoubleType()),
        StructField("q_tag", StringType()),
        StructField("p", IntegerType()),
        StructField("rdist", LongType()),
        StructField("nb_feed", StringType()),
        StructField("nb_police_district", StringType()),
        StructField("nb_event_date", DateType()),
        StructField("distance", DoubleType()),
        StructField("nb_label", DoubleType()),
        StructField("rank", IntegerType()),
    ]
)


def _minkowski(diff: np.ndarray, p: int) -> np.ndarray:
    if p == 1:
        return np.abs(diff).sum(axis=-1)
    if p == 2:
        return np.sqrt((diff * diff).sum(axis=-1))
    return (np.abs(diff) ** p).sum(axis=-1) ** (1.0 / p)


def _rank_candidates(qi: np.ndarray, ri: np.ndarray, dist: np.ndarray, k: int):
    """From candidate pairs, keep per query the ``k`` best by (rounded distance,
    ref position); refs are pre-sorted by neighbour key."""
    rounded = np.rint(dist * ROUND_SCALE).astype(np.int64)
    order = np.lexsort((ri, rounded, qi))
    qi, ri, dist, rounded = qi[order], ri[order], dist[order], rounded[order]
    starts = np.r_[0, np.flatnonzero(np.diff(qi)) + 1]
    sizes = np.diff(np.r_[starts, len(qi)])
    pos = np.arange(len(qi)) - np.repeat(starts, sizes)
    keep = pos < k
    return qi[keep], ri[keep], dist[keep], rounded[keep], pos[keep] + 1


def _l2_candidates(qx: np.ndarray, rx: np.ndarray, k: int):
    """Exact L2 top-k: a BLAS pass bounds each query's k-th distance, then only
    pairs within a safe margin of it are re-scored exactly."""
    kk = min(k, rx.shape[0])
    qn = (qx * qx).sum(axis=1)
    rn = (rx * rx).sum(axis=1)
    approx = qn[:, None] + rn[None, :] - 2.0 * (qx @ rx.T)
    kth = np.partition(approx, kk - 1, axis=1)[:, kk - 1]
    tol = 1e-9 * (1.0 + qn.max() + rn.max())
    qi, ri = np.nonzero(approx <= (kth + 2 * tol)[:, None])
    diff = qx[qi] - rx[ri]
    return _rank_candidates(qi, ri, np.sqrt((diff * diff).sum(axis=1)), kk)


def _dense_candidates(qx: np.ndarray, ref_t: np.ndarray, k: int, p: int):
    """Exact top-k for p != 2; ``ref_t`` is the reference matrix transposed.

    A float32 pass, one feature at a time on 2-D arrays, bounds each query's
    k-th distance; only pairs within a safe margin of it are re-scored in
    float64, so the ranking is exact.
    """
    kk = min(k, ref_t.shape[1])
    q32, r32 = qx.astype(np.float32), ref_t.astype(np.float32)
    dist = np.zeros((qx.shape[0], ref_t.shape[1]), dtype=np.float32)
    tmp = np.empty_like(dist)
    for f in range(ref_t.shape[0]):
        np.subtract(q32[:, f:f + 1], r32[f][None, :], out=tmp)
        np.abs(tmp, out=tmp)
        if p != 1:
            np.power(tmp, p, out=tmp)
        dist += tmp
    if p != 1:
        dist **= 1.0 / p
    kth = np.partition(dist, kk - 1, axis=1)[:, kk - 1].astype(np.float64)
    margin = 1e-4 * (1.0 + kth)
    qi, ri = np.nonzero(dist <= (kth + margin).astype(np.float32)[:, None])
    exact = _minkowski(qx[qi] - ref_t.T[ri], p)
    return _rank_candidates(qi, ri, exact, kk)


def _candidates_fn(k: int, ps: tuple[int, ...]):
    def run(queries: pd.DataFrame, refs: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or refs.empty:
            return pd.DataFrame({f.name: pd.Series(dtype=object) for f in _CANDIDATES.fields})
        refs = refs.sort_values(["r_feed", "r_district", "r_date"], kind="stable").reset_index(drop=True)
        ref_x = np.stack(refs["r_x"].to_numpy()).astype(np.float64)
        ref_label = refs["r_label"].to_numpy(dtype=np.float64)
        ref_cols = {c: refs[c].to_numpy() for c in ("r_feed", "r_district", "r_date")}
        q_x = np.stack(queries["q_x"].to_numpy()).astype(np.float64)
        q_cols = {c: queries[c].to_numpy() for c in ("g", "q_feed", "q_district", "q_date", "q_label", "q_tag")}
        ref_t = np.ascontiguousarray(ref_x.T)
        n_ref = ref_x.shape[0]
        out = []
        for p in ps:
            batch = max(1, PAIR_BUDGET // max(1, n_ref))
            for start in range(0, len(queries), batch):
                qx = q_x[start:start + batch]
                if p == 2:
                    qi, ri, dist, rounded, rank = _l2_candidates(qx, ref_x, k)
                else:
                    qi, ri, dist, rounded, rank = _dense_candidates(qx, ref_t, k, p)
                qi = qi + start
                frame = {name: values[qi] for name, values in q_cols.items()}
                frame.update(
                    p=np.full(len(qi), p, dtype=np.int32),
                    rdist=rounded,
                    nb_feed=ref_cols["r_feed"][ri],
                    nb_police_district=ref_cols["r_district"][ri],
                    nb_event_date=ref_cols["r_date"][ri],
                    distance=dist,
                    nb_label=ref_label[ri],
                    rank=rank.astype(np.int32),
                )
                out.append(pd.DataFrame(frame))
        return pd.concat(out, ignore_index=True)[[f.name for f in _CANDIDATES.fields]]

    return run


_ERRORS = StructType(
    [
        StructField("g", IntegerType()),
        StructField("tag", StringType()),
        StructField("p", IntegerType()),
        StructField("k", IntegerType()),
        StructField("weights", StringType()),
        StructField("rows", LongType()),
        StructField("abs_sum", DoubleType()),
        StructField("sq_sum", DoubleType()),
    ]
)


def _predictions_matrix(labels: np.ndarray, dist: np.ndarray) -> dict[str, np.ndarray]:
    """Uniform and inverse-distance predictions for k = 1..K from sorted
    (queries x K) neighbour labels and distances."""
    ks = np.arange(1, labels.shape[1] + 1)
    uniform = np.cumsum(labels, axis=1) / ks
    zero = dist == 0
    zero_n = np.cumsum(zero, axis=1)
    zero_sum = np.cumsum(np.where(zero, labels, 0.0), axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        inv = np.where(zero, 0.0, 1.0 / np.where(zero, 1.0, dist))
        weighted = np.cumsum(inv * labels, axis=1) / np.cumsum(inv, axis=1)
        weighted = np.where(zero_n > 0, zero_sum / np.maximum(zero_n, 1), weighted)
    return {"uniform": uniform, "distance": weighted}


def _errors_fn(k: int, ps: tuple[int, ...]):
    search = _candidates_fn(k, ps)

    def run(queries: pd.DataFrame, refs: pd.DataFrame) -> pd.DataFrame:
        cands = search(queries, refs)
        out = []
        if cands.empty:
            return pd.DataFrame(out, columns=[f.name for f in _ERRORS.fields])
        cands = cands.sort_values(["g", "q_tag", "p", "q_feed", "q_district", "q_date", "rank"], kind="stable")
        for (g, tag, p), part in cands.groupby(["g", "q_tag", "p"], sort=False):
            kk = int(part["rank"].max())
            labels = part["nb_label"].to_numpy().reshape(-1, kk)
            dist = part["distance"].to_numpy().reshape(-1, kk)
            truth = part["q_label"].to_numpy().reshape(-1, kk)[:, 0]
            for weights, pred in _predictions_matrix(labels, dist).items():
                err = pred - truth[:, None]
                abs_sum, sq_sum = np.abs(err).sum(axis=0), (err * err).sum(axis=0)
                for j in range(kk):
                    out.append((int(g), tag, int(p), j + 1, weights, len(truth), float(abs_sum[j]), float(sq_sum[j])))
        return pd.DataFrame(out, columns=[f.name for f in _ERRORS.fields])

    return run


def _blocked_inputs(queries: DataFrame, refs: DataFrame, chunk_rows: int, query_blocks: int | None):
    spark = queries.sparkSession
    ship_package(spark)
    largest = refs.groupBy("g").count().agg(F.max("count")).first()[0] or 0
    chunks = max(1, math.ceil(largest / chunk_rows))
    blocks = query_blocks or max(1, 4 * int(spark.sparkContext.defaultParallelism) // chunks)
    q = queries.select(
        F.col("g").cast("int"),
        F.pmod(F.xxhash64(*KEY), F.lit(blocks)).cast("int").alias("b"),
        F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("c"),
        F.col("feed").alias("q_feed"),
        F.col("police_district").alias("q_district"),
        F.col("event_date").alias("q_date"),
        F.col("x").alias("q_x"),
        F.col("label").cast("double").alias("q_label"),
        F.col("tag").alias("q_tag"),
    )
    r = refs.select(
        F.col("g").cast("int"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("b"),
        F.pmod(F.xxhash64(*KEY), F.lit(chunks)).cast("int").alias("c"),
        F.col("feed").alias("r_feed"),
        F.col("police_district").alias("r_district"),
        F.col("event_date").alias("r_date"),
        F.col("x").alias("r_x"),
        F.col("label").cast("double").alias("r_label"),
    )
    return q.groupBy("g", "b", "c").cogroup(r.groupBy("g", "b", "c")), chunks


def neighbor_errors(
    queries: DataFrame, refs: DataFrame, k: int, ps: tuple[int, ...] = (2,), chunk_rows: int = 65536,
) -> DataFrame:
    """MAE and MSE per (g, tag, p, k, weights) for every k up to ``k``.

    When one chunk holds every reference row of a group, each task's top k
    is final and the task returns only error sums per setting; otherwise
    the neighbour lists are merged first.
    """
    grouped, chunks = _blocked_inputs(queries, refs, chunk_rows, None)
    if chunks == 1:
        partial = grouped.applyInPandas(_errors_fn(k, tuple(ps)), schema=_ERRORS)
    else:
        preds = predictions_by_k(neighbor_candidates(queries, refs, k, ps, chunk_rows))
        err = F.col("q_label") - F.col("prediction")
        partial = preds.groupBy(F.col("g"), F.col("q_tag").alias("tag"), "p", "k", "weights").agg(
            F.count(F.lit(1)).alias("rows"), F.sum(F.abs(err)).alias("abs_sum"), F.sum(err * err).alias("sq_sum")
        )
    total = partial.groupBy("g", "tag", "p", "k", "weights").agg(
        F.sum("rows").alias("rows"), F.sum("abs_sum").alias("a"), F.sum("sq_sum").alias("s")
    )
    return total.select(
        "g", "tag", "p", "k", "weights", "rows",
        (F.col("a") / F.col("rows")).alias("mae"), (F.col("s") / F.col("rows")).alias("mse"),
    )


def neighbor_candidates(
    queries: DataFrame,
    refs: DataFrame,
    k: int,
    ps: tuple[int, ...] = (2,),
    chunk_rows: int = 65536,
    query_blocks: int | None = None,
) -> DataFrame:
    """Top-``k`` neighbours of every query within its group ``g``.

    ``queries``: g, feed, police_district, event_date, x (array<double>),
    label, tag. ``refs``: g, feed, police_district, event_date, x, label.
    Returns one row per (query, p, rank) with rank 1..k.
    """
    grouped, chunks = _blocked_inputs(queries, refs, chunk_rows, query_blocks)
    cands = grouped.applyInPandas(_candidates_fn(k, tuple(ps)), schema=_CANDIDATES)
    if chunks == 1:
        return cands
    order = Window.partitionBy("g", "q_feed", "q_district", "q_date", "p").orderBy(
        "rdist", "nb_feed", "nb_police_district", "nb_event_date"
    )
    return cands.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def predictions_by_k(neighbors: DataFrame) -> DataFrame:
    """Uniform and inverse-distance predictions for every k up to the list length.

    Running sums over rank give all k at once. With distance weights, any
    neighbour at distance 0 takes all the weight (shared equally among such
    neighbours).
    """
    w = (
        Window.partitionBy("g", "q_feed", "q_district", "q_date", "p")
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    zero = F.col("distance") == 0
    cum = neighbors.select(
        "g", "q_feed", "q_district", "q_date", "q_label", "q_tag", "p", "rank",
        F.sum("nb_label").over(w).alias("s_label"),
        F.sum(F.when(zero, 1).otherwise(0)).over(w).alias("s_zero"),
        F.sum(F.when(zero, F.col("nb_label")).otherwise(0.0)).over(w).alias("s_zero_label"),
        F.sum(F.when(~zero, 1.0 / F.col("distance")).otherwise(0.0)).over(w).alias("s_w"),
        F.sum(F.when(~zero, F.col("nb_label") / F.col("distance")).otherwise(0.0)).over(w).alias("s_wl"),
    )
    uniform = F.col("s_label") / F.col("rank")
    weighted = F.when(F.col("s_zero") > 0, F.col("s_zero_label") / F.col("s_zero")).otherwise(
        F.col("s_wl") / F.col("s_w")
    )
    both = F.explode(
        F.array(
            F.struct(F.lit("uniform").alias("weights"), uniform.alias("prediction")),
            F.struct(F.lit("distance").alias("weights"), weighted.alias("prediction")),
        )
    )
    return cum.select(
        "g", "q_feed", "q_district", "q_date", "q_label", "q_tag", "p",
        F.col("rank").cast("int").alias("k"), both.alias("w"),
    ).select("g", "q_feed", "q_district", "q_date", "q_label", "q_tag", "p", "k", "w.weights", "w.prediction")


def error_by_setting(preds: DataFrame, by: list[str]) -> DataFrame:
    err = F.col("q_label") - F.col("prediction")
    return preds.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse")
    )

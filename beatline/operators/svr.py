"""Epsilon-insensitive kernel regression (SVR) solved in the primal.

The model is f(x) = w . phi(x) + b minimising
    1/2 |w|^2 + C * sum_i max(0, |y_i - f(x_i)| - epsilon).

phi is explicit: for the polynomial kernel (g x.x' + coef0)^degree it is the
set of scaled monomials of degree <= ``degree`` (exact); for the radial
kernel exp(-g |x - x'|^2) it is a Nystroem map on landmark rows
(approximate). It is solved by a primal-dual interior-point method. Every row
has a slack s above its loss and three multipliers; they and (w, b) move
together along the central path. Each round makes three Spark passes over the
rows of all fits. The first builds each fit's weighted Gram matrix
(per-partition partial sums, reduced per fit inside Spark), from which the
driver solves one system of the feature map's size. The second looks ahead
along a step straight to the minimum; what it misses there corrects the real
step, so that few rounds are needed. The third finds how far that step can go.
Rows keep no state between passes: a task replays the steps so far, which
costs one product with their directions. The multipliers also bound the
minimum from below, so a fit ends when it is provably close to it.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from beatline.session import ship_package

EPSILON = 0.1


def _monomials(width: int, degree: int) -> tuple[list[tuple[int, ...]], np.ndarray]:
    terms, scales = [], []
    for j in range(degree + 1):
        for combo in itertools.combinations_with_replacement(range(width), j):
            counts = np.bincount(np.array(combo, dtype=int), minlength=width) if combo else np.zeros(width, int)
            multinomial = math.factorial(j) / np.prod([math.factorial(c) for c in counts])
            terms.append(combo)
            scales.append(multinomial)
    return terms, np.array(scales)


class FeatureMap:
    """phi for one kernel setting; ``transform`` maps an (n, width) array."""

    def __init__(self, kernel: str, width: int, gamma: float, coef0: float = 3.0, degree: int = 3,
                 landmarks: np.ndarray | None = None):
        self.kernel, self.width, self.gamma, self.coef0, self.degree = kernel, width, gamma, coef0, degree
        if kernel == "poly":
            self.terms, multinomial = _monomials(width, degree)
            j = np.array([len(t) for t in self.terms])
            binom = np.array([math.comb(degree, int(k)) for k in j])
            self.coef = np.sqrt(binom * coef0 ** (degree - j) * gamma ** j * multinomial)
        elif kernel == "rbf":
            self.landmarks = landmarks
            k_mm = self._rbf(landmarks, landmarks)
            vals, vecs = np.linalg.eigh(k_mm)
            keep = vals > 1e-10 * vals.max()
            self.proj = vecs[:, keep] / np.sqrt(vals[keep])
        else:
            raise ValueError(f"unknown kernel {kernel!r}")

    def _rbf(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        d2 = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T
        return np.exp(-self.gamma * np.maximum(d2, 0.0))

    @property
    def size(self) -> int:
        return len(self.terms) if self.kernel == "poly" else self.proj.shape[1]

    def raw(self, x: np.ndarray) -> np.ndarray:
        """The monomials of degree <= ``degree`` without kernel weights."""
        out = np.empty((x.shape[0], len(self.terms)), order="F")
        place = {combo: i for i, combo in enumerate(self.terms)}
        columns = np.asfortranarray(x)
        for i, combo in enumerate(self.terms):
            out[:, i] = out[:, place[combo[:-1]]] * columns[:, combo[-1]] if combo else 1.0
        return out

    def transform(self, x: np.ndarray) -> np.ndarray:
        if self.kernel == "rbf":
            return self._rbf(x, self.landmarks) @ self.proj
        return self.raw(x) * self.coef[None, :]

    def core(self, x: np.ndarray) -> np.ndarray:
        """What the features are mixed from: kernel values or plain monomials."""
        return self._rbf(x, self.landmarks) if self.kernel == "rbf" else self.raw(x)

    def onto_core(self, directions: np.ndarray) -> np.ndarray:
        """M with ``core(x) @ M == transform(x) @ directions``."""
        return self.proj @ directions if self.kernel == "rbf" else self.coef[:, None] * directions

    def from_core(self, sums: np.ndarray) -> np.ndarray:
        """``v @ transform(x)`` from ``v @ core(x)``."""
        return sums @ self.proj if self.kernel == "rbf" else sums * self.coef


class LinearMap:
    """phi(z) = A z on coordinates z of a reduced basis."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix

    @property
    def size(self) -> int:
        return self.matrix.shape[0]

    def transform(self, z: np.ndarray) -> np.ndarray:
        return z @ self.matrix.T

    def core(self, z: np.ndarray) -> np.ndarray:
        """What the features are mixed from: the coordinates themselves."""
        return z

    def onto_core(self, directions: np.ndarray) -> np.ndarray:
        """M with ``core(z) @ M == transform(z) @ directions``."""
        return self.matrix.T @ directions

    def from_core(self, sums: np.ndarray) -> np.ndarray:
        """``v @ transform(z)`` from ``v @ core(z)``."""
        return self.matrix @ sums


def reduce_poly(fmap: FeatureMap, basis: np.ndarray) -> LinearMap:
    """The exact polynomial feature map on basis coordinates z = B' m(x).

    Every row's monomials m(x) lie in the span of ``basis`` (B), so its
    weighted features are D m(x) = D B z. With D B = U R (QR), the optimal
    w lies in span(U) and w = U v keeps |w| = |v|: fitting on R z is the
    same problem in rank(B) dimensions instead of one per monomial.
    """
    _, r = np.linalg.qr(fmap.coef[:, None] * basis)
    return LinearMap(r)


class SpanMap:
    """The features of ``reduce_poly`` for any row, also one outside the span."""

    def __init__(self, fmap: FeatureMap, basis: np.ndarray):
        self.fmap, self.directions = fmap, np.linalg.qr(fmap.coef[:, None] * basis)[0]

    def transform(self, x: np.ndarray) -> np.ndarray:
        return self.fmap.transform(x) @ self.directions


def predicted(rows: DataFrame, fmap, coef: np.ndarray) -> DataFrame:
    """Add ``prediction``: a fitted regression's value for each row's ``x``."""
    ship_package(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast((fmap, coef))

    @F.pandas_udf("double")
    def predict(column: pd.Series) -> pd.Series:
        fmap, coef = shared.value
        if column.empty:
            return pd.Series(dtype=np.float64)
        return pd.Series(fmap.transform(np.stack(column.to_numpy()).astype(np.float64)) @ coef[:-1] + coef[-1])

    return rows.withColumn("prediction", predict("x"))


#: Rows whose features are computed together, which bounds a task's memory.
BLOCK_ROWS = 4096


def _blocks(x: pd.Series) -> Iterator[np.ndarray]:
    """The feature arrays of some rows as matrices of at most ``BLOCK_ROWS`` rows."""
    values = x.to_numpy()
    for start in range(0, len(values), BLOCK_ROWS):
        yield np.stack(values[start : start + BLOCK_ROWS]).astype(np.float64)


def _square_root_factor(gram: np.ndarray, rel_tol: float) -> np.ndarray:
    """F with F F' = ``gram``, but for what lies below ``rel_tol`` of its largest eigenvalue.

    A few products with random vectors span a matrix of low rank. The trace
    tells exactly how much they miss; if that is too much, more are taken.
    """
    size, tried = len(gram), 64
    while True:
        tried = min(size, 2 * tried)
        span = np.eye(size)
        if tried < size:
            span = np.linalg.qr(gram @ np.random.default_rng(0).normal(size=(size, tried)))[0]
        vals, vecs = np.linalg.eigh(span.T @ gram @ span)
        top = max(vals.max(initial=0.0), 1e-300)
        if tried == size or np.trace(gram) - vals.sum() <= rel_tol * top:
            keep = vals > rel_tol * top
            return span @ vecs[:, keep] * np.sqrt(vals[keep])


def span_bases(rows: DataFrame, raws: dict[int, FeatureMap], rel_tol: float = 1e-11) -> dict[int, np.ndarray]:
    """Per group ``grp``, an orthonormal basis of the span of its rows' monomials.

    Each partition factors its own monomial Gram and sends only the
    low-rank square-root factor; the factors of a group are stacked and
    decomposed once more, so no full monomial Gram crosses the shuffle.
    """
    spark = rows.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(raws)
    schema = StructType(
        [StructField("grp", IntegerType()), StructField("cols", IntegerType()), StructField("blob", BinaryType())]
    )

    def factor(batches):
        maps = shared.value
        grams = {}
        for pdf in batches:
            for grp, part in pdf.groupby("grp", sort=False):
                for x in _blocks(part["x"]):
                    m = maps[int(grp)].raw(x)
                    g = m.T @ m
                    grams[int(grp)] = np.add(grams[int(grp)], g, out=g) if int(grp) in grams else g
        out = []
        for grp, g in grams.items():
            f = _square_root_factor(g, rel_tol)
            out.append((grp, f.shape[1], np.ascontiguousarray(f).tobytes()))
        yield pd.DataFrame(out, columns=["grp", "cols", "blob"])

    parts = rows.select(F.col("grp").cast("int"), "x").mapInPandas(factor, schema=schema).collect()
    shared.unpersist()
    stacked: dict[int, list[np.ndarray]] = {}
    for row in parts:
        width = len(raws[row["grp"]].terms)
        stacked.setdefault(row["grp"], []).append(
            np.frombuffer(row["blob"], dtype=np.float64).reshape(width, row["cols"])
        )
    bases = {}
    for grp, blocks in stacked.items():
        u, sv, _ = np.linalg.svd(np.hstack(blocks), full_matrices=False)
        keep = sv > np.sqrt(rel_tol) * sv.max()
        bases[grp] = u[:, keep]
    return bases


def project_rows(rows: DataFrame, raws: dict[int, FeatureMap], bases: dict[int, np.ndarray]) -> DataFrame:
    """Replace ``x`` by the coordinates z = B' m(x) of each row's monomials."""
    spark = rows.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast((raws, bases))

    def project(batches):
        maps, bs = shared.value
        for pdf in batches:
            out = pdf.copy()
            zs = [None] * len(pdf)
            for grp, idx in pdf.groupby("grp", sort=False).indices.items():
                z = np.vstack([maps[int(grp)].raw(x) @ bs[int(grp)] for x in _blocks(pdf["x"].iloc[idx])])
                for j, i in enumerate(idx):
                    zs[i] = z[j]
            out["x"] = zs
            yield out

    return rows.mapInPandas(project, schema=rows.schema)


#: The barrier weight at the start, as a multiple of C and the labels' mean size.
START = 3.0
#: The least share of the barrier weight that a step aims to leave.
LEAST_LEFT = 0.1


def _start(labels: np.ndarray, mu: float, c: float, eps: float) -> np.ndarray:
    """Each row's gaps for f = 0, on the central path at barrier weight ``mu``.

    The gaps are s - r + eps, s + r + eps and s for slack s and residual r, and
    must stay positive. The slack minimises C s - mu [the sum of their logs].
    It lies between mu / C and 3 mu / C above its lower bound, and Newton's
    method climbs to it from below.
    """
    s = np.maximum(0.0, np.abs(labels) - eps) + mu / c
    for _ in range(7):
        inverse = 1.0 / np.stack([s - labels + eps, s + labels + eps, s])
        s = s + (inverse.sum(0) - c / mu) / (inverse**2).sum(0)
    return np.stack([s - labels + eps, s + labels + eps, s])


def _changes(gaps: np.ndarray, multipliers: np.ndarray, move: np.ndarray, target: np.ndarray | float, c: float) -> tuple[np.ndarray, np.ndarray]:
    """Newton's changes of gaps and multipliers, towards products of ``target``, when f changes by ``move``."""
    up, down, _ = ratios = multipliers / gaps
    wanted = target / gaps
    ds = (wanted.sum(0) - c - (up - down) * move) / ratios.sum(0)
    opened = np.stack([ds + move, ds - move, ds])
    return opened, wanted - multipliers - ratios * opened


def _step(gaps: np.ndarray, multipliers: np.ndarray, ahead: np.ndarray, move: np.ndarray, mu: float, c: float) -> tuple[np.ndarray, np.ndarray]:
    """The changes of a whole step to barrier weight ``mu``, corrected by what the look ahead missed."""
    opened, grown = _changes(gaps, multipliers, ahead, 0.0, c)
    return _changes(gaps, multipliers, move, mu - opened * grown, c)


def _replayed(labels: np.ndarray, moves: np.ndarray, path: list[tuple[float, float]], start: float, c: float, eps: float) -> tuple[np.ndarray, np.ndarray]:
    """Gaps and multipliers after the steps of ``path`` (barrier weight, length), begun at barrier weight ``start``.

    ``moves`` holds two columns per step: how f changes along the look ahead and along the step.
    """
    gaps = _start(labels, start, c, eps)
    multipliers = start / gaps
    for (mu, length), ahead, move in zip(path, moves.T[::2], moves.T[1::2]):
        opened, grown = _step(gaps, multipliers, ahead, move, mu, c)
        gaps, multipliers = gaps + length * opened, multipliers + length * grown
    return gaps, multipliers


def _longest(gaps: np.ndarray, multipliers: np.ndarray, opened: np.ndarray, grown: np.ndarray) -> float:
    """How far all rows can go along a step, at most 1, before a gap or multiplier reaches zero."""
    return 1.0 / max(1.0, float((-opened / gaps).max()), float((-grown / multipliers).max()))


def _features(memo: dict, fmap, x: np.ndarray) -> np.ndarray:
    """phi(x) with an intercept column, computed once per map object in ``memo``."""
    key = id(fmap)
    if key not in memo:
        memo[key] = np.hstack([fmap.transform(x), np.ones((x.shape[0], 1))])
    return memo[key]


_PACKED = "grp int, rows int, size double, x binary, label binary"


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of rows as plain bytes, which every pass reads without taking them apart; ``size`` adds up |label|."""
    for pdf in batches:
        out = []
        for grp, part in pdf.groupby("grp", sort=False):
            labels = part["label"].to_numpy(dtype=np.float64)
            for i, x in enumerate(_blocks(part["x"])):
                some = labels[i * BLOCK_ROWS :][: len(x)]
                out.append((grp, len(x), np.abs(some).sum(), x.tobytes(), some.tobytes()))
        yield pd.DataFrame(out, columns=["grp", "rows", "size", "x", "label"])


_SUMS = StructType([StructField("fit", IntegerType()), StructField("blob", BinaryType())])
# Whether Spark deletes an action's shuffle files when the action ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Delete each action's shuffle files at once; else those of all rounds stay on disk together."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def _pull(gaps: np.ndarray, multipliers: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """How much each row pulls f up when its multipliers should change by ``wanted`` and its slack follows."""
    up, down, _ = ratios = multipliers / gaps
    return wanted[0] - wanted[1] - (up - down) * wanted.sum(0) / ratios.sum(0)


def _row_sums(phi: np.ndarray, labels: np.ndarray, gaps: np.ndarray, multipliers: np.ndarray, c: float, eps: float) -> np.ndarray:
    """What the driver needs for the next step and the duality gap, as sums over rows."""
    up, down, _ = ratios = multipliers / gaps
    total, tilt = ratios.sum(0), up - down
    weight = np.maximum(up + down - tilt**2 / total, 0.0)
    dual = multipliers[0] - multipliers[1]
    columns = np.stack([np.maximum(dual, 0.0), np.minimum(dual, 0.0), tilt * c / total, _pull(gaps, multipliers, 1.0 / gaps)])
    loss = c * np.maximum(0.0, np.abs(gaps[1] - gaps[0]) / 2 - eps).sum()
    scaled = phi * np.sqrt(weight)[:, None]
    numbers = [len(labels), (multipliers * gaps).sum(), loss, *(columns[:2] @ labels)]
    return np.concatenate([numbers, (columns @ phi).ravel(), (scaled.T @ scaled).ravel()])


def _halved(sums: np.ndarray, size: int) -> np.ndarray:
    """Only the upper half of the Gram matrix in ``_row_sums``, which is symmetric."""
    rest = len(sums) - size * size
    return np.append(sums[:rest], sums[rest:].reshape(size, size)[np.triu_indices(size)])


def _ahead_sums(fmap, core: np.ndarray, gaps: np.ndarray, multipliers: np.ndarray, move: np.ndarray, c: float) -> np.ndarray:
    """How far a step straight to the minimum could go, and what it misses as sums over rows."""
    opened, grown = _changes(gaps, multipliers, move, 0.0, c)
    pull = _pull(gaps, multipliers, opened * grown / gaps)
    return np.concatenate([[_longest(gaps, multipliers, opened, grown), (opened * grown).sum()], fmap.from_core(pull @ core), [pull.sum()]])


def _ahead_merged(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.append(min(one[0], other[0]), one[1:] + other[1:])


class _Totals:
    """The sums of ``_row_sums`` over all rows of a fit, halved."""

    def __init__(self, sums: np.ndarray, size: int):
        self.rows, products, self.loss, self.up_labels, self.down_labels = sums[:5]
        self.mu = products / (3 * self.rows)
        self.up, self.down, self.pull, self.centre = sums[5 : 5 + 4 * size].reshape(4, size)
        upper = np.zeros((size, size))
        upper[np.triu_indices(size)] = sums[5 + 4 * size :]
        self.gram = upper + np.triu(upper, 1).T

    def is_close(self, w: np.ndarray, c: float, eps: float, tolerance: float) -> bool:
        """Whether the objective at ``w`` is within ``tolerance`` (relative) of its minimum.

        Row weights within C that add up to zero bound the minimum from
        below, so the heavier sign is scaled down. An objective near zero is
        compared with the loss C * eps.
        """
        plus, minus = self.up[-1], -self.down[-1]
        both = min(plus, minus)
        scale_up, scale_down = both / max(plus, 1e-300), both / max(minus, 1e-300)
        v = scale_up * self.up[:-1] + scale_down * self.down[:-1]
        bound = scale_up * self.up_labels + scale_down * self.down_labels - 2 * eps * both - 0.5 * float(v @ v)
        objective = 0.5 * float(w[:-1] @ w[:-1]) + self.loss
        return objective - bound <= tolerance * (objective + c * eps)

    def direction(self, w: np.ndarray, mu: float = 0.0, missed: np.ndarray | float = 0.0) -> np.ndarray:
        """Newton's step of [w, b] towards the barrier weight ``mu``."""
        penalty = np.append(np.ones(len(w) - 1), 0.0)
        return np.linalg.solve(np.diag(penalty + 1e-12) + self.gram, self.pull + mu * self.centre - missed - penalty * w)

    def next_weight(self, length: float, products: float) -> float:
        """The barrier weight to aim at: the lower, the more of it the look ahead could remove."""
        left = (1.0 - length) * self.mu + length**2 * products / (3 * self.rows)
        return self.mu * min(1.0, max(LEAST_LEFT, (left / self.mu) ** 3))


def fit_many(rows: DataFrame, maps: dict, c_of: dict[int, float], members: dict[int, int] | None = None,
             eps: float = EPSILON, tolerance: float = 3e-3, rounds: int = 60, buckets: int = 2) -> dict[int, np.ndarray]:
    """Fit one SVR per fit id. ``rows``: grp (int), x (array<double>), label;
    ``members`` maps each fit to the row group it is fitted on (by default
    the fit id itself), so fits sharing inputs share one pass over them.

    A fit ends when its objective is provably within ``tolerance`` (relative)
    of the minimum; a fit that isn't after ``rounds`` rounds is an error.
    Each group's rows are spread over at least ``buckets`` partitions of their
    own, so no task holds a whole fit. Returns per fit [w, b].
    """
    spark = rows.sparkSession
    ship_package(spark)
    members = members or {f: f for f in maps}
    groups = sorted(set(members.values()))
    buckets = max(buckets, -(-int(spark.sparkContext.defaultParallelism) // len(groups)))
    place = F.array_position(F.array(*map(F.lit, groups)), F.col("grp")) - 1
    bucket = F.pmod(F.xxhash64("x", "label"), F.lit(buckets))
    data = (
        rows.select(F.col("grp").cast("int"), "x", F.col("label").cast("double"))
        .repartitionById(buckets * len(groups), (place * buckets + bucket).cast("int"))
        .mapInPandas(_packed, schema=_PACKED)
        .persist()
    )
    # Slacks begin about as large as the losses they bound: far smaller ones would stop every early step.
    sizes = {r["grp"]: r["size"] for r in data.groupBy("grp").agg((F.sum("size") / F.sum("rows")).alias("size")).collect()}
    start = {f: START * c_of[f] * (sizes.get(members[f], 0.0) + eps) for f in maps}
    coefs = {f: np.zeros(m.size + 1) for f, m in maps.items()}
    directions = {f: np.zeros((m.size + 1, 0)) for f, m in maps.items()}
    path: dict[int, list[tuple[float, float]]] = {f: [] for f in maps}
    fixed = spark.sparkContext.broadcast(maps)

    def over_rows(fits: set[int], measure, merge, large: bool = False) -> dict[int, np.ndarray]:
        """``measure`` each fit's rows in every block and ``merge`` the results, ``large`` ones inside Spark."""
        fits_of: dict[int, list[int]] = {}
        for fit in sorted(fits):
            fits_of.setdefault(members[fit], []).append(fit)
        shared = spark.sparkContext.broadcast(({f: (directions[f], path[f], start[f], c_of[f]) for f in fits}, fits_of))

        def partial(batches):
            steps, of_group = shared.value
            found = {}
            for pdf in batches:
                for grp, x, labels in zip(pdf["grp"], pdf["x"], pdf["label"], strict=True):
                    labels = np.frombuffer(labels)
                    x, memo = np.frombuffer(x).reshape(len(labels), -1), {}
                    for fit in of_group.get(int(grp), []):
                        piece = measure(memo, fixed.value[fit], x, labels, *steps[fit])
                        found[fit] = piece if fit not in found else merge(found[fit], piece)
            if large:
                found = {fit: _halved(v, fixed.value[fit].size + 1) for fit, v in found.items()}
            yield pd.DataFrame([(fit, v.tobytes()) for fit, v in found.items()], columns=["fit", "blob"])

        def combined(found: Iterable[tuple[int, bytes]]) -> dict[int, np.ndarray]:
            total: dict[int, np.ndarray] = {}
            for fit, blob in found:
                piece = np.frombuffer(blob)
                total[fit] = merge(total[fit], piece) if fit in total else piece
            return total

        def combine(pdf: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame([(fit, v.tobytes()) for fit, v in combined(zip(pdf["fit"], pdf["blob"], strict=True)).items()], columns=["fit", "blob"])

        pieces = data.where(F.col("grp").isin(sorted(fits_of))).mapInPandas(partial, schema=_SUMS)
        with _shuffles_deleted(spark):
            result = combined((pieces.groupBy("fit").applyInPandas(combine, schema=_SUMS) if large else pieces).collect())
        shared.unpersist()
        return result

    def sums(memo, fmap, x, labels, steps, done, first, c):
        phi = _features(memo, fmap, x)
        return _row_sums(phi, labels, *_replayed(labels, phi @ steps, done, first, c, eps), c, eps)

    def moves_of(memo, fmap, x, steps):
        if id(fmap) not in memo:
            memo[id(fmap)] = fmap.core(x)
        return memo[id(fmap)], memo[id(fmap)] @ fmap.onto_core(steps[:-1]) + steps[-1]

    def ahead(memo, fmap, x, labels, steps, done, first, c):
        core, moves = moves_of(memo, fmap, x, steps)
        return _ahead_sums(fmap, core, *_replayed(labels, moves[:, :-1], done, first, c, eps), moves[:, -1], c)

    def length(memo, fmap, x, labels, steps, done, first, c):
        _, moves = moves_of(memo, fmap, x, steps)
        now = _replayed(labels, moves[:, :-2], done[:-1], first, c, eps)
        return np.array([_longest(*now, *_step(*now, *moves[:, -2:].T, done[-1][0], c))])

    active = set(maps)
    for _ in range(rounds):
        totals = {fit: _Totals(values, maps[fit].size + 1) for fit, values in over_rows(active, sums, np.add, large=True).items()}
        active = {fit for fit in active if not totals[fit].is_close(coefs[fit], c_of[fit], eps, tolerance)}
        if not active:
            break
        for fit in active:
            directions[fit] = np.column_stack([directions[fit], totals[fit].direction(coefs[fit])])
        for fit, (reach, products, *missed) in over_rows(active, ahead, _ahead_merged).items():
            mu = totals[fit].next_weight(reach, products)
            directions[fit] = np.column_stack([directions[fit], totals[fit].direction(coefs[fit], mu, np.array(missed))])
            path[fit].append((mu, 0.0))
        for fit, values in over_rows(active, length, np.minimum).items():
            step = 1.0 if values[0] >= 1.0 else 0.99 * float(values[0])
            path[fit][-1] = (path[fit][-1][0], step)
            coefs[fit] = coefs[fit] + step * directions[fit][:, -1]
    fixed.unpersist()
    data.unpersist()
    if active:
        raise RuntimeError(f"{len(active)} of {len(maps)} kernel regressions didn't converge in {rounds} rounds")
    return coefs


def score_many(rows: DataFrame, maps: dict, coefs: dict[int, np.ndarray],
               members: dict[int, int] | None = None) -> DataFrame:
    """Rows, MAE and MSE per (fit, tag) of fitted SVRs; ``rows``: grp, tag, x, label."""
    spark = rows.sparkSession
    ship_package(spark)
    members = members or {f: f for f in maps}
    by_group: dict[int, list[int]] = {}
    for fit, grp in members.items():
        by_group.setdefault(grp, []).append(fit)
    shared = spark.sparkContext.broadcast((maps, coefs, by_group))

    def score(batches):
        fmaps, cur, fits_of = shared.value
        for pdf in batches:
            out = []
            for (grp, tag), part in pdf.groupby(["grp", "tag"], sort=False):
                x = np.stack(part["x"].to_numpy()).astype(np.float64)
                y = part["label"].to_numpy(dtype=np.float64)
                features = {}
                for fit in fits_of.get(int(grp), []):
                    phi = _features(features, fmaps[fit], x)
                    err = y - phi @ cur[fit]
                    out.append((fit, tag, len(y), float(np.abs(err).sum()), float((err * err).sum())))
            yield pd.DataFrame(out, columns=["fit", "tag", "rows", "abs_sum", "sq_sum"])

    schema = "fit int, tag string, rows bigint, abs_sum double, sq_sum double"
    partial = rows.select(F.col("grp").cast("int"), "tag", "x", "label").mapInPandas(score, schema=schema)
    total = partial.groupBy("fit", "tag").agg(
        F.sum("rows").alias("rows"), F.sum("abs_sum").alias("a"), F.sum("sq_sum").alias("s")
    )
    return total.select("fit", "tag", "rows", (F.col("a") / F.col("rows")).alias("mae"), (F.col("s") / F.col("rows")).alias("mse"))


def auto_gamma(values_var: float, width: int) -> float:
    """1 / (feature count x variance of all feature values), or 1 when constant."""
    return 1.0 / (width * values_var) if values_var > 0 else 1.0

"""Find near-equal vectors with spherical-cap filters.

The filters are directions, and a vector passes those that it lies close to.
Near-equal vectors pass mostly the same ones, while two others rarely share
any. Directions are products of short random codes: each part of the vector
is compared with a few code words, and the list of all combinations whose
parts add up to enough is read off without trying every one.

In a large table many unrelated vectors share a filter too. They are told
apart by outlines, bits that say on which side of some random planes a vector
lies. Only pairs with similar outlines leave the join and are compared exactly.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.llm.graph import connected_components
from beatline.llm.storage import stored
from beatline.session import ship_package

PARTS = 3
CODE_WORDS = 48
#: Several turned copies of the code, so that no vector lies badly to all of them.
ROTATIONS = 12
#: How far out a filter begins, in standard deviations of a random vector's product with it.
REACH = 3.7
#: Random planes of an outline, in words of 64 bits.
OUTLINE_WORDS = 2


@lru_cache(maxsize=4)
def product_code(size: int, parts: int, code_words: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Random rotations, and the code words of each part; the same in every task."""
    random = np.random.default_rng(size)
    rotations = [np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(ROTATIONS)]
    codes = []
    for part in np.array_split(np.arange(size), parts):
        words = random.standard_normal((code_words, len(part)))
        norm = np.linalg.norm(words, axis=1, keepdims=True)
        codes.append(words / np.where(norm > 0, norm, 1) * np.sqrt(len(part) / size))
    return rotations, codes


def passed_filters(unit: np.ndarray, reach: float = REACH, parts: int = PARTS, code_words: int = CODE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """All filters that unit vectors pass: the row of each vector and the filter's number.

    Partial sums that even the best remaining parts can't complete are
    dropped, so only few combinations are looked at.
    """
    size = unit.shape[1]
    rotations, codes = product_code(size, parts, code_words)
    need, cuts, found = reach / np.sqrt(size), np.cumsum([0, *(c.shape[1] for c in codes)]), []
    for first, rotation in enumerate(rotations):
        turned = unit @ rotation
        scores = [turned[:, a:b] @ c.T for a, b, c in zip(cuts[:-1], cuts[1:], codes, strict=True)]
        best = np.array([s.max(axis=1) for s in scores])
        row, number, total = np.arange(len(unit)), np.full(len(unit), first), np.zeros(len(unit))
        for k, part in enumerate(scores):
            summed = total[:, None] + part[row]
            i, j = np.nonzero(summed >= need - best[k + 1 :].sum(axis=0)[row][:, None])
            row, number, total = row[i], number[i] * code_words + j, summed[i, j]
        found.append((row, number))
    row, number = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(row, kind="stable")
    return row[order], number[order]


def outlines(vectors: np.ndarray) -> np.ndarray:
    """For each vector, on which side of each random plane it lies, as words of 64 bits."""
    planes = np.random.default_rng([vectors.shape[1], OUTLINE_WORDS]).standard_normal((vectors.shape[1], 64 * OUTLINE_WORDS))
    return np.packbits(vectors @ planes > 0, axis=1).view(np.int64)


def outline_limit(cosine: float) -> int:
    """In how many bits the outlines of vectors with at least this cosine differ at most.

    Each plane parts two vectors with a chance in proportion to their angle.
    Five standard deviations more than the mean miss one pair in 100,000 at most.
    """
    bits, chance = 64 * OUTLINE_WORDS, np.arccos(np.clip(cosine, -1.0, 1.0)) / np.pi
    return int(np.ceil(bits * chance + 5 * np.sqrt(bits * chance * (1 - chance))))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _unit(column: pa.Array) -> np.ndarray:
    rows = _matrix(column)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9, reach: float = REACH) -> DataFrame:
    """Link vectors with a cosine of at least ``cosine`` and label their components.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable by links, its own included)
    and ``kept`` (whether it is that one), a row for each input row. Equal
    vectors are compared once and their links counted for each. Vectors that
    are null, empty, zero or hold null or non-finite values link with
    nothing, nor do vectors of different lengths. A null id stays null, links
    with nothing and is kept. No link is reported below the limit; a few
    above it can be missed, the fewer the lower ``reach`` is.
    """
    ship_package(vectors.sparkSession)
    item = F.col(vector_col)
    sound = F.col(id_col).isNotNull() & ~F.exists(item, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(item, lambda x: x != 0)
    # Two hashes with different seeds stand for the vector from here on.
    keys = [F.xxhash64(item).alias("key_a"), F.xxhash64(F.lit(1), item).alias("key_b")]
    rows = vectors.select(F.col(id_col).alias("vec_id"), item.alias("vector"), F.coalesce(sound, F.lit(False)).alias("sound"), *keys)
    classes = stored(
        rows.where("sound").groupBy("key_a", "key_b").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("n"), F.first("vector").alias("vector")),
        "vector-classes",
    )

    @F.arrow_udf("array<bigint>")
    def filters(column: pa.Array) -> pa.Array:
        lengths = column.value_lengths().to_numpy(zero_copy_only=False)
        found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(column)
        for length in np.unique(lengths):
            place = np.flatnonzero(lengths == length)
            for some in np.array_split(place, len(place) // 500 + 1):
                row, number = passed_filters(_unit(column.take(pa.array(some))), reach)
                ends = np.searchsorted(row, np.arange(len(some) + 1))
                for i, a, b in zip(some, ends[:-1], ends[1:], strict=True):
                    found[i] = number[a:b]
        return pa.array(found, pa.list_(pa.int64()))

    @F.arrow_udf("double")
    def cosines(left: pa.Array, right: pa.Array) -> pa.Array:
        out = np.full(len(left), -1.0)
        lengths = left.value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            place = pa.array(np.flatnonzero(lengths == length))
            a, b = _matrix(left.take(place)), _matrix(right.take(place))
            out[place.to_numpy()] = np.einsum("ij,ij->i", a, b) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))
        return pa.array(out)

    @F.arrow_udf("array<bigint>")
    def outlined(column: pa.Array) -> pa.Array:
        lengths = column.value_lengths().to_numpy(zero_copy_only=False)
        found = np.zeros((len(column), OUTLINE_WORDS), np.int64)
        for length in np.unique(lengths):
            place = np.flatnonzero(lengths == length)
            found[place] = outlines(_unit(column.take(pa.array(place))))
        return pa.array(list(found), pa.list_(pa.int64()))

    passed = classes.select(
        F.col("first_id").alias("id"), F.size("vector").alias("length"), outlined("vector").alias("outline"), F.explode(filters("vector")).alias("filter")
    )
    passed = passed.select("id", "length", "filter", *(F.col("outline")[i].alias(f"word_{i}") for i in range(OUTLINE_WORDS)))
    one, other = passed.alias("one"), passed.alias("other")
    differing = sum(F.bit_count(F.col(f"one.word_{i}").bitwiseXOR(F.col(f"other.word_{i}"))) for i in range(OUTLINE_WORDS))
    alike = (F.col("one.id") < F.col("other.id")) & (differing <= outline_limit(cosine))
    same_filter = (F.col("one.filter") == F.col("other.filter")) & (F.col("one.length") == F.col("other.length"))
    pairs = one.join(other, same_filter & alike).select(F.col("one.id").alias("a"), F.col("other.id").alias("b")).distinct()
    for side in "ab":
        pairs = pairs.join(classes.select(F.col("first_id").alias(side), F.col("vector").alias(f"vector_{side}"), F.col("n").alias(f"n_{side}")), side)
    near = pairs.select("a", "b", "n_a", "n_b", cosines("vector_a", "vector_b").alias("cosine"))
    links = stored(near.where(F.col("cosine") >= cosine), "vector-links")
    both = links.select(F.col("a").alias("first_id"), F.col("n_b").alias("others")).union(links.select("b", "n_a"))
    degrees = both.groupBy("first_id").agg(F.sum("others").alias("others"))
    groups = connected_components(links).withColumnRenamed("node", "first_id")
    labelled = classes.drop("vector").join(degrees, "first_id", "left").join(groups, "first_id", "left")
    labelled = labelled.select(
        "key_a", "key_b", F.lit(True).alias("sound"), (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "first_id").alias("component")
    )
    found = rows.drop("vector").join(labelled, ["key_a", "key_b", "sound"], "left")
    component = F.coalesce("component", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))

"""Regression trees grown on counts per feature vector, level by level.

Rows with equal features can't be told apart, so they are first added up to
one cell. Spark then finds the best split of every large node at once, from
sums per feature value. A node with few enough cells goes to one task, which
grows everything below it. There is no depth limit, and a node is also split
where nothing is gained yet, since its children may gain.

Splits don't depend on when growth stops. The tree for a depth and a minimum
split size is therefore the full tree, cut at the first node of each path that
is that deep or that small. One tree serves a whole grid of settings. The
driver holds the nodes: at most twice as many as there are cells, which the
calendar and the districts bound.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from beatline.session import scratch_path, ship_package

#: Deeper than any tree.
MAX_DEPTH = 1 << 30
#: Cells of a node whose whole subtree one task grows.
TASK_CELLS = 8192


@dataclass
class TreeNodes:
    """A fitted tree as arrays indexed by node position (root at 0)."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    prediction: np.ndarray
    count: np.ndarray
    leaf: np.ndarray
    depth: int

    def _next(self, current: np.ndarray, x: np.ndarray) -> np.ndarray:
        below = np.where(x[np.arange(len(x)), self.feature[current]] <= self.threshold[current], self.left[current], self.right[current])
        return np.where(self.leaf[current], current, below)

    def paths(self, x: np.ndarray, deepest: int = MAX_DEPTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per row and depth: node prediction, row count and leaf flag along its path."""
        current, found = np.zeros(len(x), np.int64), []
        for _ in range(min(deepest, self.depth) + 1):
            found.append((self.prediction[current], self.count[current], self.leaf[current]))
            current = self._next(current, x)
        return tuple(np.stack(values, axis=1) for values in zip(*found, strict=True))

    def predict(self, x: np.ndarray, max_depth: int = MAX_DEPTH, min_split: int = 2) -> np.ndarray:
        """What the tree cut at ``max_depth`` / ``min_split`` gives each row."""
        current = np.zeros(len(x), np.int64)
        for _ in range(min(max_depth, self.depth)):
            current = np.where(self.count[current] < min_split, current, self._next(current, x))
        return self.prediction[current]


def cut_predictions(paths, max_depth: int, min_split: int) -> np.ndarray:
    """Prediction of the tree cut at ``max_depth`` / ``min_split`` for each row, from its path."""
    preds, counts, leaves = paths
    levels = preds.shape[1]
    depth = np.arange(levels)[None, :]
    stop = leaves | (counts < min_split) | (depth >= min(max_depth, levels - 1))
    first = stop.argmax(axis=1)
    return preds[np.arange(preds.shape[0]), first]


@dataclass
class _Growing:
    """Nodes of one tree while it grows; a node without children is a leaf."""

    feature: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    prediction: list[float] = field(default_factory=list)
    count: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)

    def add(self, prediction: float, count: int, depth: int) -> int:
        for values, value in zip(vars(self).values(), (0, 0.0, 0, 0, prediction, count, depth), strict=True):
            values.append(value)
        return len(self.depth) - 1

    def split(self, node: int, feature: int, threshold: float, left: int, right: int) -> None:
        self.feature[node], self.threshold[node], self.left[node], self.right[node] = feature, threshold, left, right

    def graft(self, node: int, below: _Growing) -> None:
        """Put another tree in the place of a leaf."""
        start = len(self.depth) - 1
        place = [node, *range(start + 1, start + len(below.depth))]
        for i in range(1, len(below.depth)):
            self.add(below.prediction[i], below.count[i], self.depth[node] + below.depth[i])
        for i, at in enumerate(place):
            if below.left[i]:
                self.split(at, below.feature[i], below.threshold[i], place[below.left[i]], place[below.right[i]])

    def nodes(self) -> TreeNodes:
        arrays = {name: np.array(values) for name, values in vars(self).items()}
        depth = int(arrays.pop("depth").max())
        return TreeNodes(**arrays, leaf=arrays["left"] == 0, depth=depth)


def best_split(x: np.ndarray, n: np.ndarray, total: np.ndarray) -> tuple[int, float] | None:
    """Feature and threshold that leave the least squared error; None if all cells have equal features.

    ``n`` and ``total`` are the rows of each cell and the sum of their labels.
    The first feature and the smallest threshold win among equals.
    """
    order = np.argsort(x, axis=0, kind="stable")
    value = np.take_along_axis(x, order, axis=0)
    rows, labels = np.cumsum(n[order], axis=0), np.cumsum(total[order], axis=0)
    apart = value[1:] > value[:-1]
    if not apart.any():
        return None
    left_n, left, right_n, right = rows[:-1], labels[:-1], rows[-1] - rows[:-1], labels[-1] - labels[:-1]
    explained = np.where(apart, left * left / left_n + right * right / right_n, -np.inf).T
    feature, at = np.unravel_index(explained.argmax(), explained.shape)
    return int(feature), float((value[at, feature] + value[at + 1, feature]) / 2)


def _subtree(x: np.ndarray, n: np.ndarray, total: np.ndarray, low: np.ndarray, high: np.ndarray, max_depth: int) -> _Growing:
    """Grow the whole tree of some cells; ``low`` and ``high`` are their least and greatest labels."""
    tree = _Growing()
    rows = np.arange(len(n))
    open_nodes = [(tree.add(total.sum() / n.sum(), int(n.sum()), 0), rows)]
    while open_nodes:
        node, rows = open_nodes.pop()
        if len(rows) == 1 or tree.depth[node] >= max_depth or low[rows].min() == high[rows].max():
            continue
        found = best_split(x[rows], n[rows], total[rows])
        if found is None:
            continue
        goes_left = x[rows, found[0]] <= found[1]
        sides = [rows[goes_left], rows[~goes_left]]
        children = [tree.add(total[side].sum() / n[side].sum(), int(n[side].sum()), tree.depth[node] + 1) for side in sides]
        tree.split(node, *found, *children)
        open_nodes += zip(children, sides, strict=True)
    return tree


_SUBTREE = (
    "tree int, node int, feature array<int>, threshold array<double>, left array<int>, right array<int>, "
    "prediction array<double>, count array<bigint>, depth array<int>"
)


def _subtrees(cells: DataFrame, max_depth: int):
    """The trees below all nodes that are small enough for one task."""

    def grow(rows: pa.Table) -> pa.Table:
        x = np.array(rows["features"].to_pylist(), np.float64)
        columns = [rows[c].to_numpy() for c in ("n", "total", "low", "high")]
        tree = _subtree(x, *columns, max_depth - rows["depth"][0].as_py())
        parts = {name: pa.array([values]) for name, values in vars(tree).items()}
        schema = pa.schema(
            [("tree", pa.int32()), ("node", pa.int32())]
            + [(name, pa.list_({"threshold": pa.float64(), "prediction": pa.float64(), "count": pa.int64()}.get(name, pa.int32()))) for name in parts]
        )
        return pa.table({"tree": rows["tree"][:1], "node": rows["node"][:1], **parts}).cast(schema)

    for row in cells.groupBy("tree", "node").applyInArrow(grow, _SUBTREE).toLocalIterator():
        yield row["tree"], row["node"], _Growing(*(list(row[name]) for name in vars(_Growing())))


def _splits(cells: DataFrame) -> DataFrame:
    """The best split of every node, as in ``best_split``."""
    values = cells.select("tree", "node", "n", "total", F.posexplode("features").alias("feature", "value"))
    values = values.groupBy("tree", "node", "feature", "value").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    whole = Window.partitionBy("tree", "node", "feature")
    rising = whole.orderBy("value")
    left_n, left = F.sum("n").over(rising), F.sum("total").over(rising)
    right_n, right = F.sum("n").over(whole) - left_n, F.sum("total").over(whole) - left
    values = values.select(
        "tree", "node", "feature", ((F.col("value") + F.lead("value").over(rising)) / 2).alias("threshold"),
        (left * left / left_n + F.try_divide(right * right, right_n)).alias("explained"),
    ).where("threshold is not null")
    order = F.struct("explained", -F.col("feature"), -F.col("threshold"))
    return values.groupBy("tree", "node").agg(F.max_by(F.struct("feature", "threshold"), order).alias("split"))


def grow_trees(rows: DataFrame, max_depth: int = MAX_DEPTH, task_cells: int = TASK_CELLS) -> dict[int, TreeNodes]:
    """Grow one tree for each ``g`` of ``rows`` (``g, features, label``), all at once.

    A node is a leaf if its features or its labels are all equal or it is
    ``max_depth`` deep; it predicts its rows' mean label.
    """
    spark = rows.sparkSession
    ship_package(spark)
    label = F.col("label").cast("double")
    sums = [F.count(F.lit(1)).alias("n"), F.sum(label).alias("total"), F.min(label).alias("low"), F.max(label).alias("high")]
    cells = rows.groupBy(F.col("g").cast("int").alias("tree"), F.col("features").cast("array<double>").alias("features")).agg(*sums)
    cells = cells.select("*", F.lit(0).alias("node"), F.lit(0).alias("depth"))
    sums = [F.count(F.lit(1)).alias("cells"), F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("low").alias("low"), F.max("high").alias("high")]
    trees: dict[int, _Growing] = {}
    small = []
    while True:
        path = scratch_path(spark, "tree-cells")
        cells.write.parquet(path)
        cells = spark.read.schema(cells.schema).parquet(path)
        nodes = cells.groupBy("tree", "node", "depth").agg(*sums).collect()
        for r in nodes:
            found = trees.setdefault(r["tree"], _Growing())
            if not found.depth:
                found.add(0.0, 0, 0)
            found.prediction[r["node"]], found.count[r["node"]] = r["total"] / r["n"], r["n"]
        small.append(_of_nodes(cells, [r for r in nodes if r["cells"] <= task_cells]))
        large = [r for r in nodes if r["cells"] > task_cells and r["depth"] < max_depth and r["low"] < r["high"]]
        if not large:
            break
        cells = _of_nodes(cells, large)
        splits = []
        for tree, node, (feature, threshold) in _splits(cells).collect():
            depth = trees[tree].depth[node] + 1
            # The children get their places here, and their means when their cells are counted.
            children = [trees[tree].add(0.0, 0, depth) for _ in range(2)]
            trees[tree].split(node, feature, threshold, *children)
            splits.append((tree, node, feature, threshold, *children))
        splits = spark.createDataFrame(splits, "tree int, node int, feature int, threshold double, left int, right int")
        goes_left = F.col("features")[F.col("feature")] <= F.col("threshold")
        child = F.when(goes_left, F.col("left")).otherwise(F.col("right"))
        cells = cells.join(splits, ["tree", "node"]).select(
            "tree", "features", "n", "total", "low", "high", child.alias("node"), (F.col("depth") + 1).alias("depth")
        )
    for tree, node, below in _subtrees(reduce(DataFrame.unionByName, small), max_depth):
        trees[tree].graft(node, below)
    return {g: tree.nodes() for g, tree in trees.items()}


def _of_nodes(cells: DataFrame, nodes: list[Row]) -> DataFrame:
    """The cells of these nodes; there are few of them, since each level at most doubles the large ones."""
    ids = cells.sparkSession.createDataFrame([(r["tree"], r["node"]) for r in nodes], "tree int, node int")
    return cells.join(ids, ["tree", "node"], "left_semi")


def fit_deep_tree(spark: SparkSession, train: DataFrame, features: str = "features", label: str = "label", depth: int = MAX_DEPTH) -> TreeNodes:
    """One tree for one table; cuts at any depth up to ``depth`` are then free."""
    return grow_trees(train.select(F.lit(0).alias("g"), F.col(features).alias("features"), F.col(label).alias("label")), depth)[0]


_ERRORS = StructType(
    [
        StructField("g", IntegerType()),
        StructField("tag", StringType()),
        StructField("max_depth", IntegerType()),
        StructField("min_samples_split", IntegerType()),
        StructField("rows", LongType()),
        StructField("abs_sum", DoubleType()),
        StructField("sq_sum", DoubleType()),
    ]
)


def grid_errors(rows: DataFrame, trees: dict[int, TreeNodes], depths: list[int], splits: list[int]) -> DataFrame:
    """MAE and MSE of every cut (depth, split) setting of each group's tree.

    ``rows``: g (which tree), tag (e.g. train / validation), features, label.
    """
    settings = list(itertools.product(depths, splits))
    ship_package(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(trees)

    def score(batches):
        trees_here = shared.value
        for pdf in batches:
            out = []
            for (g, tag), part in pdf.groupby(["g", "tag"], sort=False):
                x = np.stack(part["features"].to_numpy()).astype(np.float64)
                y = part["label"].to_numpy(dtype=np.float64)
                paths = trees_here[int(g)].paths(x, max(depths))
                for depth, split in settings:
                    err = y - cut_predictions(paths, depth, split)
                    out.append((int(g), tag, depth, split, len(y), float(np.abs(err).sum()), float((err * err).sum())))
            yield pd.DataFrame(out, columns=[f.name for f in _ERRORS.fields])

    partial = rows.select(F.col("g").cast("int"), "tag", "features", "label").mapInPandas(score, schema=_ERRORS)
    total = partial.groupBy("g", "tag", "max_depth", "min_samples_split").agg(
        F.sum("rows").alias("rows"), F.sum("abs_sum").alias("abs_sum"), F.sum("sq_sum").alias("sq_sum")
    )
    return total.select(
        "g", "tag", "max_depth", "min_samples_split", "rows",
        (F.col("abs_sum") / F.col("rows")).alias("mae"), (F.col("sq_sum") / F.col("rows")).alias("mse"),
    )


def predicted(rows: DataFrame, tree: TreeNodes, max_depth: int = MAX_DEPTH, min_split: int = 2) -> DataFrame:
    """Add ``prediction``: the cut tree's output for each row's ``features``."""
    ship_package(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    @F.pandas_udf("double")
    def predict(features: pd.Series) -> pd.Series:
        x = np.stack(features.to_numpy()).astype(np.float64) if len(features) else np.zeros((0, 1))
        return pd.Series(shared.value.predict(x, max_depth, min_split))

    return rows.withColumn("prediction", predict("features"))

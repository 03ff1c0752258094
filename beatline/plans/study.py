"""The model-selection study: both feeds, reproducible splits, three model families.

Training rows are district-day cells from the current and the conformed
legacy feed. Every search shares work across its grid: one neighbour list
per fold serves all (k, weights, p) settings, and one deep tree per fold
serves all (depth, split size) settings.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from beatline.operators import features as feat
from beatline.operators import knn, svr, tree
from beatline.plans.feeds import feed_daily_counts

CALENDAR = ["year", "month", "day"]
HOLDOUT_DAYS = 10
FOLDS = list(range(feat.FOLDS))
TREE_DEPTHS = list(range(1, 21))
TREE_SPLITS = [2, 3, 4]
KNN_K = list(range(1, 21))
KNN_WEIGHTS = ["uniform", "distance"]
KNN_P = [1, 2]
FULL_TRAIN = 100


def _mean(error: str) -> Column:
    """A mean over folds, rounded so that equal errors stay equal in whatever order they are summed."""
    return F.round(F.avg(error), 12)


# ---------------------------------------------------------------- inputs


def study_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Study training rows of both feeds and the feature names."""
    daily = feed_daily_counts(spark, data_dir)
    vocab = feat.district_vocabulary(daily)
    rows = feat.build_training_rows(feat.trim_recent(daily, HOLDOUT_DAYS), vocab, CALENDAR)
    return rows, feat.feature_names(vocab, CALENDAR)


def split_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    rows, names = study_rows(spark, data_dir)
    return feat.assign_split(rows).persist(), names


def study_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return study_rows(spark, data_dir)[0]


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = study_rows(spark, data_dir)
    return feat.assign_split(rows).select("feed", "police_district", "event_date", "h", "split", "fold")


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, names = split_rows(spark, data_dir)
    return feat.scaling_stats(rows.where(F.col("split") == "train"), names)


# ---------------------------------------------------------------- scaling


def _stats_by_group(rows: DataFrame) -> DataFrame:
    """Per group g: arrays of feature means and scales (population std, 1 if 0)."""
    cells = rows.select("g", F.posexplode("features").alias("i", "v")).groupBy("g", "i").agg(
        F.avg("v").alias("m"), F.stddev_pop("v").alias("s")
    )
    ordered = cells.groupBy("g").agg(F.array_sort(F.collect_list(F.struct("i", "m", "s"))).alias("st"))
    return ordered.select(
        "g",
        F.transform("st", lambda e: e["m"]).alias("mean"),
        F.transform("st", lambda e: F.when((e["s"] == 0) | e["s"].isNull(), F.lit(1.0)).otherwise(e["s"])).alias("scale"),
    )


def _standardize(rows: DataFrame, stats: DataFrame) -> DataFrame:
    scaled = F.transform("features", lambda x, i: (x - F.col("mean")[i]) / F.col("scale")[i])
    return rows.join(stats, "g", "inner").withColumn("x", scaled).drop("mean", "scale")


def _fold_copies(train: DataFrame) -> DataFrame:
    """Each train row once per fold g; ``fits`` marks rows outside fold g."""
    return train.withColumn("g", F.explode(F.array(*[F.lit(f) for f in FOLDS]))).withColumn(
        "fits", F.col("fold") != F.col("g")
    )


def _scaled_folds(train: DataFrame) -> DataFrame:
    copies = _fold_copies(train)
    stats = _stats_by_group(copies.where("fits"))
    return _standardize(copies, stats).withColumn(
        "tag", F.when(F.col("fits"), F.lit("train")).otherwise(F.lit("val"))
    )


def _scaled_holdout(rows: DataFrame) -> DataFrame:
    """All rows scaled by the train split's statistics, tagged by split, g = 0."""
    rows = rows.withColumn("g", F.lit(0))
    stats = _stats_by_group(rows.where(F.col("split") == "train"))
    return _standardize(rows, stats).withColumn("tag", F.col("split"))


# ---------------------------------------------------------------- neighbours


def _neighbor_list_output(neighbors: DataFrame) -> DataFrame:
    return neighbors.select(
        F.col("q_feed").alias("feed"),
        F.col("q_district").alias("police_district"),
        F.col("q_date").alias("event_date"),
        F.col("rank").cast("int"),
        "nb_feed", "nb_police_district", "nb_event_date", "distance", "nb_label",
    )


def knn_neighbor_lists(spark: SparkSession, data_dir: str, k: int = 20, p: int = 2) -> DataFrame:
    """For each test row, its k nearest train rows in standardised feature space."""
    rows, _ = split_rows(spark, data_dir)
    points = _scaled_holdout(rows)
    test_only = points.where(F.col("split") == "test")
    refs = points.where(F.col("split") == "train")
    neighbors = knn.neighbor_candidates(
        test_only.select("g", "feed", "police_district", "event_date", "x", "label", "tag"),
        refs.select("g", "feed", "police_district", "event_date", "x", "label"),
        k, (p,),
    )
    return _neighbor_list_output(neighbors)


def _knn_test_predictions(rows: DataFrame, k: int, weights: str, p: int) -> DataFrame:
    points = _scaled_holdout(rows)
    neighbors = knn.neighbor_candidates(
        points.where(F.col("split") == "test").select("g", "feed", "police_district", "event_date", "x", "label", "tag"),
        points.where(F.col("split") == "train").select("g", "feed", "police_district", "event_date", "x", "label"),
        k, (p,),
    )
    preds = knn.predictions_by_k(neighbors)
    return preds.where((F.col("k") == k) & (F.col("weights") == weights))


def knn_predict(spark: SparkSession, data_dir: str, k: int = 5, weights: str = "uniform", p: int = 2) -> DataFrame:
    rows, _ = split_rows(spark, data_dir)
    preds = _knn_test_predictions(rows, k, weights, p)
    return preds.select(
        F.col("q_feed").alias("feed"),
        F.col("q_district").alias("police_district"),
        F.col("q_date").alias("event_date"),
        F.col("q_label").alias("label"),
        "prediction",
    )


def _fold_summary(errors: DataFrame, params: list[str]) -> DataFrame:
    """Per setting: fold mean/std of validation MAE, mean validation MSE, mean train MAE."""
    val = errors.where(F.col("tag") == "val").groupBy(*params).agg(
        _mean("mae").alias("mean_val_mae"), F.stddev_pop("mae").alias("std_val_mae"), _mean("mse").alias("mean_val_mse")
    )
    train = errors.where(F.col("tag") == "train").groupBy(*params).agg(_mean("mae").alias("mean_train_mae"))
    summary = val.join(train, params, "inner")
    return summary.withColumn("rank_mae", F.rank().over(Window.orderBy("mean_val_mae")).cast("int"))


def _neighbor_errors(points: DataFrame, k: int, ps: tuple[int, ...], ref_filter) -> DataFrame:
    queries = points.select("g", "feed", "police_district", "event_date", "x", "label", "tag")
    refs = points.where(ref_filter).select("g", "feed", "police_district", "event_date", "x", "label")
    return knn.neighbor_errors(queries, refs, k, ps)


def _knn_search_table(rows: DataFrame) -> DataFrame:
    train = rows.where(F.col("split") == "train")
    points = _scaled_folds(train)
    errors = _neighbor_errors(points, max(KNN_K), tuple(KNN_P), F.col("fits"))
    return _fold_summary(errors, ["k", "weights", "p"])


def _weights_order(col: str = "weights"):
    return F.when(F.col(col) == "uniform", 0).otherwise(1)


def _best_knn(table: DataFrame) -> Row:
    return table.orderBy("mean_val_mae", "k", _weights_order(), "p").first()


def select_knn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold search over k 1-20, uniform/distance weights and p 1, 2."""
    rows, _ = split_rows(spark, data_dir)
    table = _knn_search_table(rows).persist()
    best = _best_knn(table)
    points = _scaled_holdout(rows)
    refit = knn.neighbor_errors(
        points.where(F.col("split") == "test").select("g", "feed", "police_district", "event_date", "x", "label", "tag"),
        points.where(F.col("split") == "train").select("g", "feed", "police_district", "event_date", "x", "label"),
        best["k"], (best["p"],),
    )
    chosen = (F.col("k") == best["k"]) & (F.col("weights") == best["weights"])
    test_mae = refit.where(chosen).first()["mae"]
    is_best = (F.col("k") == best["k"]) & (F.col("weights") == best["weights"]) & (F.col("p") == best["p"])
    return table.select(
        F.col("k").cast("int"), "weights", F.col("p").cast("int"),
        "mean_val_mae", "std_val_mae", "mean_val_mse", "mean_train_mae", "rank_mae",
        F.when(is_best, F.lit(test_mae)).cast("double").alias("test_mae"),
    )


def best_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best neighbour settings by validation MAE and by train MAE."""
    table = select_knn_model(spark, data_dir).persist()

    def block(metric: str, column: str) -> DataFrame:
        order = [F.col(column), F.col("k"), _weights_order(), F.col("p")]
        ranked = table.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        return ranked.where(F.col("rank") <= 5).select(
            F.lit(metric).alias("metric"), "rank", "k", "weights", "p", F.col(column).alias("mae")
        )

    return block("val", "mean_val_mae").unionByName(block("train", "mean_train_mae"))


# ---------------------------------------------------------------- trees


def _holdout_tree_errors(rows: DataFrame, depths: list[int], splits: list[int]) -> DataFrame:
    rows = rows.withColumn("g", F.lit(FULL_TRAIN)).withColumn("tag", F.col("split"))
    trees = tree.grow_trees(rows.where(F.col("split") == "train"), max(depths))
    return tree.grid_errors(rows, trees, depths, splits)


def fit_tree_regressor(spark: SparkSession, data_dir: str, max_depth: int | None = None, min_samples_split: int = 2) -> DataFrame:
    """Train and test error of one tree fitted on the study's train rows."""
    rows, _ = split_rows(spark, data_dir)
    depth = tree.MAX_DEPTH if max_depth is None else max_depth
    errors = _holdout_tree_errors(rows, [depth], [min_samples_split])
    return errors.select(F.col("tag").alias("split"), F.col("rows").cast("bigint"), "mae", "mse")


def _tree_search_table(rows: DataFrame) -> DataFrame:
    copies = _fold_copies(rows.where(F.col("split") == "train")).withColumn(
        "tag", F.when(F.col("fits"), F.lit("train")).otherwise(F.lit("val"))
    )
    trees = tree.grow_trees(copies.where("fits"), max(TREE_DEPTHS))
    errors = tree.grid_errors(copies, trees, TREE_DEPTHS, TREE_SPLITS)
    return _fold_summary(errors, ["max_depth", "min_samples_split"])


def _best_tree(table: DataFrame) -> Row:
    return table.orderBy("mean_val_mae", "max_depth", "min_samples_split").first()


def select_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold search over depth 1-20 and minimum split size 2, 3, 4."""
    rows, _ = split_rows(spark, data_dir)
    table = _tree_search_table(rows).persist()
    best = _best_tree(table)
    refit = _holdout_tree_errors(rows, [best["max_depth"]], [best["min_samples_split"]])
    test_mae = refit.where(F.col("tag") == "test").first()["mae"]
    is_best = (F.col("max_depth") == best["max_depth"]) & (F.col("min_samples_split") == best["min_samples_split"])
    return table.select(
        F.col("max_depth").cast("int"), F.col("min_samples_split").cast("int"),
        "mean_val_mae", "std_val_mae", "mean_val_mse", "mean_train_mae", "rank_mae",
        F.when(is_best, F.lit(test_mae)).cast("double").alias("test_mae"),
    )


def validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    table = select_tree_model(spark, data_dir)
    return table.select(
        "max_depth", "min_samples_split",
        F.col("mean_train_mae").alias("train_mae"), F.col("mean_val_mae").alias("val_mae"),
    )


# ---------------------------------------------------------------- single split


def holdout_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test MAE of 60 tree and 38 unscaled neighbour settings, no folds."""
    rows, _ = split_rows(spark, data_dir)
    tree_err = _holdout_tree_errors(rows, TREE_DEPTHS, TREE_SPLITS)
    trees = tree_err.groupBy("max_depth", "min_samples_split").pivot("tag", ["train", "test"]).agg(F.first("mae"))
    points = rows.withColumn("g", F.lit(0)).withColumn("x", F.col("features")).withColumn("tag", F.col("split"))
    knn_err = _neighbor_errors(points, 19, (2,), F.col("split") == "train")
    knns = knn_err.groupBy("k", "weights").pivot("tag", ["train", "test"]).agg(F.first("mae"))
    tree_rows = trees.select(
        F.lit("tree").alias("family"), F.col("max_depth").cast("int"), F.col("min_samples_split").cast("int"),
        F.lit(None).cast("int").alias("k"), F.lit(None).cast("string").alias("weights"),
        F.col("train").alias("train_mae"), F.col("test").alias("test_mae"),
    )
    knn_rows = knns.select(
        F.lit("knn").alias("family"), F.lit(None).cast("int").alias("max_depth"),
        F.lit(None).cast("int").alias("min_samples_split"), F.col("k").cast("int"), "weights",
        F.col("train").alias("train_mae"), F.col("test").alias("test_mae"),
    )
    return tree_rows.unionByName(knn_rows)


# ---------------------------------------------------------------- kernel regression

SVR_C = 100.0
SVR_COEF0 = 3.0
SVR_DEGREE = 3
SVR_KERNELS = ["poly", "rbf"]
SVR_SETTINGS = [{"kernel": k, "c": SVR_C, "coef0": SVR_COEF0, "degree": SVR_DEGREE} for k in SVR_KERNELS]
NYSTROEM_LANDMARKS = 600


def _gammas(points: DataFrame) -> dict[int, float]:
    """Per group: 1 / (feature count x variance of all fitting feature values)."""
    values = points.where("fits").select("g", F.size("x").alias("w"), F.explode("x").alias("v"))
    stats = values.groupBy("g").agg(F.var_pop("v").alias("var"), F.first("w").alias("w")).collect()
    return {int(r["g"]): svr.auto_gamma(r["var"] or 0.0, int(r["w"])) for r in stats}


def _landmarks(points: DataFrame, m: int = NYSTROEM_LANDMARKS) -> dict[int, np.ndarray]:
    """Per group, the fitting rows with the smallest split hash (a fixed, seeded sample)."""
    order = Window.partitionBy("g").orderBy("h", "feed", "police_district", "event_date")
    picked = points.where("fits").withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= m)
    out: dict[int, list] = {}
    for r in picked.select("g", "x").collect():
        out.setdefault(int(r["g"]), []).append(r["x"])
    return {g: np.array(v, dtype=np.float64) for g, v in out.items()}


def _svr_settings_fit(points: DataFrame, settings: list[dict]) -> tuple[DataFrame, dict]:
    """Fit every (setting, group) SVR and score it on each group's tagged rows.

    ``points``: g, fits, tag, x, label, h and the key columns. Polynomial
    fits run on the coordinates of an orthonormal basis of the span of
    each group's monomials (computed from all of the group's rows, so it
    covers the scored rows too); the span's rank is far below the monomial
    count because district indicators are one-hot, and the reduction is
    exact. All fits of one (group, degree) share one pass over its rows,
    and fits differing only in C share one feature map object, so each
    task computes those features once.
    Returns the scores (setting index ``s``, g, tag, rows, mae, mse), and by
    setting and group a feature map for new rows with the coefficients.
    """
    # The rows are few, but each grows into thousands of monomials: every core takes a share.
    points = points.repartition(points.sparkSession.sparkContext.defaultParallelism).persist()
    width = len(points.select("x").first()["x"])
    gammas = _gammas(points)
    groups = sorted(gammas)
    marks = _landmarks(points) if any(st["kernel"] == "rbf" for st in settings) else {}
    degrees = sorted({st.get("degree", SVR_DEGREE) for st in settings if st["kernel"] == "poly"})
    raws = {g * 10 + d: svr.FeatureMap("poly", width, gammas[g], 1.0, d) for g in groups for d in degrees}
    inputs = []
    if degrees:
        poly_rows = points.withColumn("_deg", F.explode(F.array(*[F.lit(d) for d in degrees]))).select(
            (F.col("g") * 10 + F.col("_deg")).cast("int").alias("grp"), "fits", "tag", "x", "label"
        )
        bases = svr.span_bases(poly_rows, raws)
        inputs.append(svr.project_rows(poly_rows, raws, bases))
    if marks:
        inputs.append(points.select((F.col("g") * 10).cast("int").alias("grp"), "fits", "tag", "x", "label"))
    rows = inputs[0] if len(inputs) == 1 else inputs[0].unionByName(inputs[1])
    rows = rows.persist()
    maps, c_of, members, built, for_new, keys = {}, {}, {}, {}, {}, {}
    for si, st in enumerate(settings):
        for g in groups:
            fit = si * 1000 + g
            c_of[fit] = st.get("c", SVR_C)
            if st["kernel"] == "poly":
                degree, coef0 = st.get("degree", SVR_DEGREE), st.get("coef0", SVR_COEF0)
                key = ("poly", g, coef0, degree)
                if key not in built:
                    fmap = svr.FeatureMap("poly", width, gammas[g], coef0, degree)
                    built[key] = svr.reduce_poly(fmap, bases[g * 10 + degree])
                    for_new[key] = fmap, bases[g * 10 + degree]
                members[fit] = g * 10 + degree
            else:
                key = ("rbf", g)
                if key not in built:
                    built[key] = svr.FeatureMap("rbf", width, gammas[g], landmarks=marks.get(g))
                members[fit] = g * 10
            maps[fit], keys[si, g] = built[key], key
    coefs = svr.fit_many(rows.where("fits").select("grp", "x", "label"), maps, c_of, members)
    scores = svr.score_many(rows.select("grp", "tag", "x", "label"), maps, coefs, members)
    rows.unpersist()
    fitted = {(si, g): (for_new.get(key, built[key]), coefs[si * 1000 + g]) for (si, g), key in keys.items()}
    return scores.withColumn("s", (F.col("fit") / 1000).cast("int")).withColumn("g", F.col("fit") % 1000), fitted


def _svr_holdout(rows: DataFrame, settings: list[dict]) -> tuple[DataFrame, dict]:
    points = _scaled_holdout(rows).withColumn("fits", F.col("split") == "train")
    return _svr_settings_fit(points, settings)


def svr_fit(spark: SparkSession, data_dir: str, kernel: str = "poly", c: float = SVR_C,
            coef0: float = SVR_COEF0, degree: int = SVR_DEGREE) -> DataFrame:
    """Train and test error of one kernel regression on the standardised study rows."""
    rows, _ = split_rows(spark, data_dir)
    scores, _ = _svr_holdout(rows, [{"kernel": kernel, "c": c, "coef0": coef0, "degree": degree}])
    return scores.select(F.col("tag").alias("split"), F.col("rows").cast("bigint"), "mae", "mse")


def _svr_search(rows: DataFrame, settings: list[dict]) -> tuple[DataFrame, dict]:
    train = rows.where(F.col("split") == "train")
    points = _scaled_folds(train)
    scores, _ = _svr_settings_fit(points, settings)
    errors = scores.withColumnRenamed("s", "setting")
    table = _fold_summary(errors, ["setting"])
    return table, settings


def _settings_frame(spark: SparkSession, settings: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(i, s["kernel"], float(s["c"]), float(s["coef0"]), int(s["degree"])) for i, s in enumerate(settings)],
        "setting int, kernel string, c double, coef0 double, degree int",
    )


def _best_svr(table: DataFrame) -> Row:
    kernel_order = F.when(F.col("kernel") == "poly", 0).otherwise(1)
    return table.orderBy("mean_val_mae", kernel_order, "c", "coef0", "degree").first()


def _select_svr(spark: SparkSession, data_dir: str, settings: list[dict]) -> DataFrame:
    rows, _ = split_rows(spark, data_dir)
    table, _ = _svr_search(rows, settings)
    table = table.join(_settings_frame(spark, settings), "setting").persist()
    best = _best_svr(table)
    chosen = settings[best["setting"]]
    refit, _ = _svr_holdout(rows, [chosen])
    test_mae = refit.where(F.col("tag") == "test").first()["mae"]
    return table.withColumn(
        "test_mae", F.when(F.col("setting") == best["setting"], F.lit(test_mae)).cast("double")
    )


def select_svr_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold comparison of the polynomial and radial kernels (C 100, coef0 3, degree 3)."""
    table = _select_svr(spark, data_dir, SVR_SETTINGS)
    return table.select(
        "kernel", "mean_val_mae", "std_val_mae", "mean_val_mse", "mean_train_mae", "rank_mae", "test_mae"
    )


def select_svr_model_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold search over kernel x C 1, 50, 100 x coef0 2-5 x degree 2-4 (72 sets).

    Radial sets ignore coef0 and degree; each distinct fit runs once and its
    scores are shared by the sets that repeat it.
    """
    grid = [
        {"kernel": k, "c": c, "coef0": c0, "degree": d}
        for k in SVR_KERNELS for c in (1.0, 50.0, 100.0) for c0 in (2.0, 3.0, 4.0, 5.0) for d in (2, 3, 4)
    ]
    distinct: dict[tuple, int] = {}
    fits = []
    for s in grid:
        key = (s["kernel"], s["c"]) if s["kernel"] == "rbf" else (s["kernel"], s["c"], s["coef0"], s["degree"])
        if key not in distinct:
            distinct[key] = len(fits)
            fits.append(s)
    table = _select_svr(spark, data_dir, fits).drop("kernel", "c", "coef0", "degree")
    mapping = spark.createDataFrame(
        [
            (
                distinct[(s["kernel"], s["c"]) if s["kernel"] == "rbf" else (s["kernel"], s["c"], s["coef0"], s["degree"])],
                s["kernel"], s["c"], s["coef0"], s["degree"],
            )
            for s in grid
        ],
        "setting int, kernel string, c double, coef0 double, degree int",
    )
    expanded = mapping.join(table, "setting")
    ranked = expanded.withColumn("rank_mae", F.rank().over(Window.orderBy("mean_val_mae")).cast("int"))
    kernel_order = F.when(F.col("kernel") == "poly", 0).otherwise(1)
    first = F.row_number().over(Window.orderBy("mean_val_mae", kernel_order, "c", "coef0", "degree"))
    ranked = ranked.withColumn("_first", first).withColumn(
        "test_mae", F.when(F.col("_first") == 1, F.col("test_mae"))
    )
    return ranked.select(
        "kernel", "c", "coef0", "degree", "mean_val_mae", "std_val_mae", "mean_val_mse", "mean_train_mae",
        "rank_mae", "test_mae",
    )


# ---------------------------------------------------------------- forecasting with a study model


@dataclass(frozen=True)
class StudyModel:
    """A fitted encoder with the scaler and regressor that belong to it.

    Rows to predict needn't have been seen in training: they get the training
    rows' columns, and a district without an indicator there has none set.
    """

    districts: list[str]
    regress: Callable[[DataFrame], DataFrame]

    def predict(self, grid: DataFrame) -> DataFrame:
        """``police_district, event_date, prediction`` for the districts and dates of ``grid``."""
        features = feat.indicator_features(self.districts, feat.calendar_columns(CALENDAR)).alias("features")
        rows = grid.select(F.lit(0).alias("g"), "police_district", "event_date", features)
        return self.regress(rows).select("police_district", "event_date", "prediction")


def _knn_regressor(rows: DataFrame) -> Callable[[DataFrame], DataFrame]:
    best = _best_knn(_knn_search_table(rows))
    train = rows.where(F.col("split") == "train").withColumn("g", F.lit(0))
    stats = _stats_by_group(train)
    refs = _standardize(train, stats).select("g", "feed", "police_district", "event_date", "x", "label")

    def regress(new: DataFrame) -> DataFrame:
        queries = _standardize(new, stats).withColumn("feed", F.lit("new")).withColumn("label", F.lit(0.0)).withColumn("tag", F.lit("new"))
        queries = queries.select("g", "feed", "police_district", "event_date", "x", "label", "tag")
        found = knn.predictions_by_k(knn.neighbor_candidates(queries, refs, best["k"], (best["p"],)))
        found = found.where((F.col("k") == best["k"]) & (F.col("weights") == best["weights"]))
        return found.select(F.col("q_district").alias("police_district"), F.col("q_date").alias("event_date"), "prediction")

    return regress


def _tree_regressor(rows: DataFrame) -> Callable[[DataFrame], DataFrame]:
    best = _best_tree(_tree_search_table(rows))
    nodes = tree.grow_trees(rows.where(F.col("split") == "train").withColumn("g", F.lit(0)), best["max_depth"])[0]
    return lambda new: tree.predicted(new, nodes, best["max_depth"], best["min_samples_split"])


def _svr_regressor(rows: DataFrame) -> Callable[[DataFrame], DataFrame]:
    table, settings = _svr_search(rows, SVR_SETTINGS)
    best = _best_svr(table.join(_settings_frame(rows.sparkSession, settings), "setting"))
    _, fitted = _svr_holdout(rows, [settings[best["setting"]]])
    fmap, coef = fitted[0, 0]
    fmap = svr.SpanMap(*fmap) if isinstance(fmap, tuple) else fmap
    stats = _stats_by_group(rows.where(F.col("split") == "train").withColumn("g", F.lit(0)))
    return lambda new: svr.predicted(_standardize(new, stats), fmap, coef)


def best_model(spark: SparkSession, data_dir: str, family: str = "knn") -> StudyModel:
    """Search one model family ('knn', 'tree' or 'svr') and refit its best setting on all train rows."""
    fit = {"knn": _knn_regressor, "tree": _tree_regressor, "svr": _svr_regressor}[family]
    rows, names = split_rows(spark, data_dir)
    return StudyModel(names[: -len(CALENDAR)], fit(rows))


# ---------------------------------------------------------------- leaderboard


def _params_text(pairs: dict) -> str:
    return ",".join(f"{k}={pairs[k]}" for k in sorted(pairs))


def model_leaderboard(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the whole study and report each family's best setting.

    Writes the legacy quarantine, each family's score table and the
    leaderboard under ``output_dir``.
    """
    from beatline.plans.feeds import conform_legacy_feed
    from beatline.session import scratch_path

    out = (output_dir or scratch_path(spark, "model-study")).rstrip("/")
    conform_legacy_feed(spark, data_dir, f"{out}/legacy")
    tables_by_family = {
        "tree": select_tree_model(spark, data_dir),
        "svr": select_svr_model(spark, data_dir),
        "knn": select_knn_model(spark, data_dir),
    }
    keys = {"tree": ["max_depth", "min_samples_split"], "svr": ["kernel"], "knn": ["k", "p", "weights"]}
    board = []
    for family, table in tables_by_family.items():
        path = f"{out}/scores/{family}"
        table.write.mode("overwrite").parquet(path)
        best = spark.read.parquet(path).where(F.col("test_mae").isNotNull()).first()
        params = _params_text({k: best[k] for k in keys[family]})
        board.append((family, params, float(best["mean_val_mae"]), float(best["test_mae"])))
    result = spark.createDataFrame(board, "family string, params string, mean_val_mae double, test_mae double")
    result.write.mode("overwrite").parquet(f"{out}/leaderboard")
    return spark.read.parquet(f"{out}/leaderboard")

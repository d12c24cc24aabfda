"""Reorder prediction: labelled feature rows, gradient-boosted trees and metrics.

The features aggregate every line of a shopper, including the labelled line
and later ones, so they leak the label (a product bought many times by a
shopper was, by definition, mostly reordered).  The models keep that design
for comparability; the "generalised" variant drops the strongest leaking
count.  Metrics are plain aggregates over the scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislekit.functions import expressions as X
from aislekit.session import dealt_by

# Feature order of the "same item" model: shopper-product, shopper, product features.
SAME_ITEM_FEATURES = [
    "user_product_order_count", "user_product_avg_cart_position", "is_favorite_product",
    "total_orders", "avg_basket_size", "rfm_recency_score", "rfm_frequency_score", "rfm_monetary_score",
    "product_diversity_score", "user_reorder_ratio", "avg_order_dow", "avg_order_hour",
    "total_times_ordered", "unique_users_ordered", "product_reorder_rate", "avg_cart_position",
    "popularity_rank",
]

# The "generalised" model leaves out the shopper-product purchase count.
GENERALIZED_FEATURES = SAME_ITEM_FEATURES[1:]

USER_FEATURES = ["total_orders", "avg_basket_size", "rfm_recency_score", "rfm_frequency_score",
                 "rfm_monetary_score", "product_diversity_score", "user_reorder_ratio", "avg_order_dow",
                 "avg_order_hour"]
PRODUCT_FEATURES = ["total_times_ordered", "unique_users_ordered", "product_reorder_rate", "avg_cart_position",
                    "popularity_rank"]
PAIR_FEATURES = ["user_product_order_count", "user_product_avg_cart_position", "is_favorite_product"]

TRAINING_COLUMNS = ["user_id", "product_id", "order_id", "order_number", "label"] + PAIR_FEATURES + \
    USER_FEATURES + PRODUCT_FEATURES

# Gradient-boosted tree settings of both models.
GBT_PARAMS = {"maxIter": 20, "maxDepth": 4, "stepSize": 0.1, "subsamplingRate": 0.8, "seed": 42}

# Quality grades by hard-prediction AUC, best first.
GRADES = ((0.85, "EXCELLENT"), (0.75, "GOOD"), (0.65, "FAIR"))


def training_set(lines: DataFrame, users: DataFrame, products: DataFrame, user_products: DataFrame,
                 keep: Sequence[str] = (), parts: int | None = None) -> DataFrame:
    """One labelled row per enriched line with 17 shopper, product and pair features.

    Lines are dealt out by shopper, once, and take the features of their pair, of which there is one per shopper
    and product; pairs stored by shopper, in ``parts`` buckets if given, stay where they are.  Shoppers' features then join there too.  The product
    table has one row per product; pass a stored one, whose size Spark knows when it chooses the join.  Missing
    matches and nulls in numeric columns become 0.
    """
    pair = user_products.select("user_id", "product_id", *PAIR_FEATURES)
    labelled = lines.select("user_id", "product_id", "order_id", "order_number",
                            F.col("reordered").cast("double").alias("label"), *keep, F.lit(True).alias("_line"))
    own = Window.partitionBy("user_id", "product_id")
    rows = (dealt_by(labelled, "user_id", parts).unionByName(pair, allowMissingColumns=True)
            .withColumns({c: F.max(c).over(own) for c in PAIR_FEATURES}).where("_line")
            .join(users.select("user_id", *USER_FEATURES), "user_id", "left")
            .join(products.select("product_id", *PRODUCT_FEATURES), "product_id", "left"))
    numeric = [c for c in TRAINING_COLUMNS if c not in ("user_id", "product_id", "order_id")]
    return rows.fillna(0, subset=numeric).select(*TRAINING_COLUMNS, *keep)


def reorder_pipeline(features: Sequence[str], params: dict | None = None) -> Pipeline:
    """Vector assembly followed by gradient-boosted trees on ``label``."""
    p = dict(GBT_PARAMS, **(params or {}))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", checkpointInterval=5, **p)
    return Pipeline(stages=[assembler, gbt])


def train_reorder_model(train: DataFrame, features: Sequence[str], params: dict | None = None) -> PipelineModel:
    return reorder_pipeline(features, params).fit(train)


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("user_id", "product_id", "label")) -> DataFrame:
    """Batch scores: ``probability`` = P(label = 1) and ``prediction`` = 1.0
    exactly when that probability exceeds 0.5."""
    scored = model.transform(df)
    prob = vector_to_array("probability").getItem(1)
    return scored.select(*keep, F.when(prob > 0.5, 1.0).otherwise(0.0).alias("prediction"),
                         prob.alias("probability"))


def confusion_counts(preds: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row with TP, TN, FP and FN, label 1.0 being positive."""
    y, p = F.col(label), F.col(prediction)
    return preds.agg(F.count_if((y == 1.0) & (p == 1.0)).alias("tp"),
                     F.count_if((y != 1.0) & (p != 1.0)).alias("tn"),
                     F.count_if((y != 1.0) & (p == 1.0)).alias("fp"),
                     F.count_if((y == 1.0) & (p != 1.0)).alias("fn"))


def _f1(p, r):
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def metric_columns(counts: DataFrame) -> DataFrame:
    """Wide metrics from confusion counts: hard AUC, accuracy and class-weighted
    precision, recall and F1 (weights are each label's share); zero
    denominators give 0."""
    tp, tn, fp, fn = (F.col(c).cast("double") for c in ("tp", "tn", "fp", "fn"))
    n = tp + tn + fp + fn
    tpr, tnr = X.ratio(tp, tp + fn), X.ratio(tn, tn + fp)
    prec1, prec0 = X.ratio(tp, tp + fp), X.ratio(tn, tn + fn)
    w1, w0 = X.ratio(tp + fn, n), X.ratio(tn + fp, n)
    return counts.select(
        "tp", "tn", "fp", "fn",
        ((tpr + tnr) / 2).alias("auc"),
        X.ratio(tp + tn, n).alias("accuracy"),
        (w1 * prec1 + w0 * prec0).alias("weighted_precision"),
        (w1 * tpr + w0 * tnr).alias("weighted_recall"),
        (w1 * _f1(prec1, tpr) + w0 * _f1(prec0, tnr)).alias("weighted_f1"),
        X.ratio(tp, n).alias("tp_share"), X.ratio(tn, n).alias("tn_share"),
        X.ratio(fp, n).alias("fp_share"), X.ratio(fn, n).alias("fn_share"))


METRIC_ORDER = ["auc", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "tp", "tn", "fp", "fn",
                "tp_share", "tn_share", "fp_share", "fn_share"]


def evaluation_metrics(preds: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row per metric name with its value (counts as doubles)."""
    wide = metric_columns(confusion_counts(preds, label, prediction))
    pairs = []
    for m in METRIC_ORDER:
        pairs += [F.lit(m), F.col(m).cast("double")]
    return wide.select(F.stack(F.lit(len(METRIC_ORDER)), *pairs).alias("metric", "value"))


def confusion_matrix(preds: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Label by prediction counts; a combination without rows is 0."""
    return preds.groupBy(F.col(label).alias("label")).agg(
        F.count_if(F.col(prediction) == 0.0).alias("pred_0"),
        F.count_if(F.col(prediction) == 1.0).alias("pred_1"))


def roc_auc(preds: DataFrame, score_col: str = "prediction", label: str = "label") -> float:
    """Area under the ROC curve of any score column, exact (no binning).  MLlib
    sorts scores with a range partitioner, so no single task sees every row."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label,
                                       metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(preds.select(F.col(score_col).cast("double").alias(score_col),
                                          F.col(label).cast("double").alias(label))))


def grade(auc: str = "auc") -> F.Column:
    expr = None
    for cut, name in GRADES:
        cond = F.col(auc) >= cut
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise("NEEDS IMPROVEMENT")


def model_report(spark: SparkSession, predictions: dict[str, DataFrame], baseline: str) -> DataFrame:
    """Five metrics per model, AUC change against ``baseline`` and a grade."""
    parts = []
    for name, preds in predictions.items():
        parts.append(metric_columns(confusion_counts(preds)).select(
            F.lit(name).alias("model"), "auc", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    # One row per model, so a window over all rows is a handful of rows.
    base = F.max(F.when(F.col("model") == baseline, F.col("auc"))).over(Window.partitionBy())
    return rows.withColumn("_base", base).select("model", "auc", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1",
                (F.col("auc") - F.col("_base")).alias("auc_change"), grade("auc").alias("grade"))


def feature_importance(spark: SparkSession, model: PipelineModel, features: Sequence[str]) -> DataFrame:
    """Importances of the fitted trees, ranked, with the running share."""
    imp = model.stages[-1].featureImportances.toArray().tolist()
    df = spark.createDataFrame([(f, float(v)) for f, v in zip(features, imp)], "feature string, importance double")
    order = [F.col("importance").desc(), F.col("feature").asc()]
    w = Window.orderBy(*order)
    return (df.withColumn("importance_rank", F.row_number().over(w).cast("int"))
            .withColumn("cumulative_share", F.sum("importance").over(w.rowsBetween(Window.unboundedPreceding, 0))))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


# Probability cut-offs of the threshold curve.
CURVE_THRESHOLDS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def threshold_curve(preds: DataFrame, thresholds: Sequence[float] = CURVE_THRESHOLDS) -> DataFrame:
    """Precision, recall and share predicted positive when ``probability``
    above each threshold counts as a reorder, to pick an operating point.
    One aggregate: each scored row is fanned out over the short threshold list."""
    cut = F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold")
    rows = preds.select("label", "probability", cut)
    pos, yes = F.col("probability") > F.col("threshold"), F.col("label") == 1.0
    c = rows.groupBy("threshold").agg(
        F.count_if(pos & yes).alias("tp"), F.count_if(pos & ~yes).alias("fp"),
        F.count_if(~pos & yes).alias("fn"), F.count(F.lit(1)).alias("rows"))
    return c.select("threshold", "tp", "fp", "fn",
                    X.ratio("tp", F.col("tp") + F.col("fp")).alias("precision"),
                    X.ratio("tp", F.col("tp") + F.col("fn")).alias("recall"),
                    X.pct(F.col("tp") + F.col("fp"), "rows").alias("predicted_positive_pct"))


def lift_by_decile(predictions: DataFrame, parts: int = 10, cells: int = 10_000) -> DataFrame:
    """Reorder rate of ``parts`` equal groups of predictions, the highest probabilities first.

    Group sizes differ by at most one, larger groups first; ``lift`` compares a
    group's reorder rate with that of all rows.  Rows are never sorted in one
    task: equal (probability, label) rows are counted first, the counts are
    ordered within ``cells`` ranges of probability, and a running total over the
    ranges gives each count its place.  A count that spans a border is divided.
    """
    total = predictions.agg(F.count(F.lit(1))).scalar()
    base_rate = predictions.agg(F.avg(F.when(F.col("label") == 1, 1.0).otherwise(0.0))).scalar()
    counts = (predictions.groupBy("probability", "label").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_cell", F.floor(F.col("probability") * cells)))
    so_far = (Window.unboundedPreceding, -1)
    before = F.sum("_n").over(Window.orderBy(F.col("_cell").desc()).rowsBetween(*so_far))
    offsets = (counts.groupBy("_cell").agg(F.sum("_n").alias("_n"))
               .select("_cell", F.coalesce(before, F.lit(0)).alias("_offset")))
    within = F.sum("_n").over(Window.partitionBy("_cell").orderBy(F.col("probability").desc(), F.col("label").desc())
                              .rowsBetween(*so_far))
    placed = (counts.join(offsets, "_cell")
              .withColumn("_start", F.col("_offset") + F.coalesce(within, F.lit(0)))
              .withColumn("_total", total)
              .withColumn("decile", F.explode(F.sequence(F.lit(1), F.lit(parts)))))

    def edge(groups: Column) -> Column:
        """Rows in the first ``groups`` groups."""
        return groups * F.floor(F.col("_total") / parts) + F.least(groups, F.col("_total") % parts)

    share = (F.least(F.col("_start") + F.col("_n"), edge(F.col("decile")))
             - F.greatest(F.col("_start"), edge(F.col("decile") - 1)))
    groups = (placed.withColumn("_rows", share).filter(F.col("_rows") > 0).groupBy("decile")
              .agg(F.sum("_rows").cast("long").alias("rows"),
                   F.sum(F.when(F.col("label") == 1, F.col("_rows")).otherwise(0)).cast("long").alias("reorders"),
                   F.min("probability").alias("min_probability"), F.max("probability").alias("max_probability"))
              .withColumn("reorder_rate", F.col("reorders") / F.col("rows"))
              .withColumn("_base", base_rate))
    return groups.select("decile", "rows", "reorders", "reorder_rate",
                         F.when(F.col("_base") > 0, F.col("reorder_rate") / F.col("_base")).alias("lift"),
                         "min_probability", "max_probability")

"""Evaluation of predictions against a 0/1 label.

Predictions travel with their rows, so every metric is one conditional
aggregate over the predictions table (partial sums per task, a one-row final
merge), whatever trained the model. Several predictors are scored in the same
pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.columns import ratio
from payrisk.functions.metrics import metric_columns
from payrisk.operators.profile import histogram
from payrisk.operators.quantiles import quantiles
from payrisk.operators.running import running_totals


def confusion_counts(df: DataFrame, predictors: dict[str, Column | str], label: str = "isFraud",
                     by: list[str] | None = None) -> DataFrame:
    """tp, fp, fn, tn per predictor (and per ``by`` group) in one aggregate pass."""
    by = by or []
    y = F.col(label)
    exprs = []
    for name, p in predictors.items():
        p = F.col(p) if isinstance(p, str) else p
        exprs.append(F.struct(
            F.lit(name).alias("predictor"),
            F.count_if((y == 1) & (p == 1)).alias("tp"),
            F.count_if((y == 0) & (p == 1)).alias("fp"),
            F.count_if((y == 1) & (p == 0)).alias("fn"),
            F.count_if((y == 0) & (p == 0)).alias("tn")))
    agg = df.groupBy(*by).agg(F.array(*exprs).alias("_cells")) if by else df.agg(F.array(*exprs).alias("_cells"))
    return agg.select(*by, F.inline("_cells"))


def confusion_long(counts: DataFrame) -> DataFrame:
    """(predictor, actual, predicted, rows): all four cells, zeros included."""
    return counts.select("predictor", F.inline(F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("rows")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("rows")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("rows")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("rows")))))


def binary_metrics(counts: DataFrame) -> DataFrame:
    """Adds accuracy, precision, recall and f1 (0 on zero denominators)."""
    return counts.withColumns(metric_columns())


def classification_report(counts: DataFrame, label_col: str = "label", with_accuracy: bool = True) -> DataFrame:
    """Per-class precision, recall, f1, support; macro and weighted averages; accuracy.

    Class '1' takes fraud as the positive class, class '0' the normal rows.
    """
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    f1_1, f1_0 = ratio(2 * p1 * r1, p1 + r1), ratio(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    acc = ratio(tp + tn, total)

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias(label_col), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("bigint").alias("support"))

    rows = [row("0", p0, r0, f1_0, s0), row("1", p1, r1, f1_1, s1)]
    if with_accuracy:
        rows.append(row("accuracy", acc, acc, acc, total))
    rows += [
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", ratio(p0 * s0 + p1 * s1, total), ratio(r0 * s0 + r1 * s1, total),
            ratio(f1_0 * s0 + f1_1 * s1, total), total),
    ]
    keep = [c for c in counts.columns if c not in ("tp", "fp", "fn", "tn")]
    return counts.select(*keep, F.inline(F.array(*rows)))


def prediction_summary(counts: DataFrame) -> DataFrame:
    """rows, predicted and actual class counts and the share flagged anomalous."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    rows = tp + fp + fn + tn
    return counts.select(
        "predictor", rows.alias("rows"), (tp + fp).alias("predicted_fraud"),
        (fn + tn).alias("predicted_normal"), (tp + fn).alias("actual_fraud"),
        (fp + tn).alias("actual_normal"),
        (F.lit(100.0) * ratio(tp + fp, rows)).alias("anomaly_pct"))


def error_rows(df: DataFrame, predictors: dict[str, Column | str], label: str = "isFraud",
               keep: list[str] | None = None) -> DataFrame:
    """Every false negative and false positive of each predictor, with ``keep`` columns."""
    keep = keep or []
    y = F.col(label)
    tagged = []
    for name, p in predictors.items():
        p = F.col(p) if isinstance(p, str) else p
        tagged.append(F.struct(F.lit(name).alias("predictor"),
                               F.when((y == 1) & (p == 0), "FN").when((y == 0) & (p == 1), "FP").alias("error")))
    return (df.select(*keep, F.inline(F.array(*tagged)))
              .filter(F.col("error").isNotNull())
              .select("predictor", *keep, "error"))


COMPARED_METRICS = ["accuracy", "precision", "recall", "f1", "tp", "fp", "fn", "tn", "predicted_frauds"]


def compare_two(metrics: DataFrame, baseline: str, challenger: str) -> DataFrame:
    """Nine metrics side by side with change = challenger - baseline."""
    m = metrics.withColumn("predicted_frauds", F.col("tp") + F.col("fp"))
    long = m.select("predictor", F.inline(F.array(*[
        F.struct(F.lit(k).alias("metric"), F.col(k).cast("double").alias("v")) for k in COMPARED_METRICS])))
    wide = (long.groupBy("metric").pivot("predictor", [baseline, challenger]).agg(F.first("v"))
                .toDF("metric", "baseline", "challenger"))
    return wide.withColumn("change", F.col("challenger") - F.col("baseline"))


def tradeoff(metrics: DataFrame, baseline: str, challenger: str, fp_limit: int = 200) -> DataFrame:
    """Recall and precision change, extra false positives, and the promotion verdict."""
    def pick(name, col):
        return F.max(F.when(F.col("predictor") == name, F.col(col)))

    both = metrics.agg(*[pick(baseline, k).alias(f"b_{k}") for k in ("recall", "precision", "fp")],
                       *[pick(challenger, k).alias(f"c_{k}") for k in ("recall", "precision", "fp")])
    return both.select(
        (F.col("c_recall") - F.col("b_recall")).alias("recall_change"),
        (F.col("c_precision") - F.col("b_precision")).alias("precision_change"),
        (F.col("c_fp") - F.col("b_fp")).cast("bigint").alias("fp_increase"),
        ((F.col("c_fp") - F.col("b_fp")) < fp_limit).alias("fp_acceptable"),
        (F.col("c_recall") >= F.col("b_recall")).alias("promote"))


def feature_gaps(df: DataFrame, features: list[str], label: str = "isFraud", digits: int = 4) -> DataFrame:
    """Per feature: fraud and normal means, their gap, the fraud population std, and a rank.

    Rank 1 is the largest unrounded gap, ties by feature name.
    """
    y = F.col(label)
    wide = df.agg(*[F.struct(
        F.avg(F.when(y == 1, F.col(f))).alias("fm"), F.avg(F.when(y == 0, F.col(f))).alias("nm"),
        F.stddev_pop(F.when(y == 1, F.col(f))).alias("fs")).alias(f) for f in features])
    long = wide.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}.fm").alias("fm"), F.col(f"{f}.nm").alias("nm"),
                 F.col(f"{f}.fs").alias("fs")) for f in features])))
    gap = F.abs(F.col("fm") - F.col("nm"))
    # Window over one row per feature: a fixed, tiny input.
    w = Window.orderBy(F.desc_nulls_last("_gap"), "feature")
    return long.withColumn("_gap", gap).select(
        "feature", F.round("fm", digits).alias("fraud_mean"), F.round("nm", digits).alias("normal_mean"),
        F.round("_gap", digits).alias("gap"), F.round("fs", digits).alias("fraud_std"),
        F.row_number().over(w).cast("int").alias("rank"))


def threshold_counts(scored: DataFrame, score: str = "anomaly_score", label: str = "isFraud", range_rows: int = 1 << 20) -> DataFrame:
    """``threshold``, each distinct score, with its own ``rows`` and ``frauds`` and those up to it, ``flagged`` and ``tp``.

    Equal scores are summed first, so they enter together. Rows without a score are left out.
    """
    steps = scored.where(F.col(score).isNotNull()).groupBy(F.col(score).alias("threshold")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("frauds"))
    return running_totals(steps, "threshold", {"flagged": "rows", "tp": "frauds"}, range_rows=range_rows)


def roc_area(scored: DataFrame, score: str = "anomaly_score", label: str = "isFraud", range_rows: int = 1 << 20) -> float | None:
    """The chance that a random fraud scores below a random normal row, ties counting half; None without one of the classes."""
    counts = threshold_counts(scored, score, label, range_rows).select(
        "frauds", (F.col("rows") - F.col("frauds")).alias("normal"), (F.col("flagged") - F.col("tp")).alias("fp"))
    # Pairs of a fraud with the normal rows that score no higher, half of those that tie taken off.
    sums = counts.agg(F.sum("frauds").alias("frauds"), F.sum("normal").alias("normal"),
                      F.sum(F.col("frauds") * (F.col("fp") - F.col("normal") / 2)).alias("lost")).first()
    pairs = (sums["frauds"] or 0) * (sums["normal"] or 0)
    return 1 - sums["lost"] / pairs if pairs else None


def threshold_curve(scored: DataFrame, score: str = "anomaly_score", label: str = "isFraud", range_rows: int = 1 << 20) -> DataFrame:
    """What flagging every row at or below each distinct ``score`` would catch: counts, recall, precision and F1.

    Rows without a score are left out.
    """
    counts = threshold_counts(scored, score, label, range_rows)
    total = counts.agg(F.sum("rows").alias("rows"), F.sum("frauds").alias("frauds")).first()
    counts = counts.select("threshold", "flagged", "tp", (F.col("flagged") - F.col("tp")).alias("fp"))

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    frauds, normal = F.lit(total["frauds"] or 0), F.lit((total["rows"] or 0) - (total["frauds"] or 0))
    return counts.withColumns({
        "recall": share(F.col("tp"), frauds), "false_positive_rate": share(F.col("fp"), normal),
        "precision": share(F.col("tp"), F.col("flagged"))}).withColumn(
        "f1", share(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def missed_score_spread(scored: DataFrame, bins: int = 20, label: str = "isFraud") -> DataFrame:
    """The scores of frauds that were not flagged, in equal bins, with their quartiles on every row; no row without any."""
    missed = scored.where((F.col(label) == 1) & (F.col("prediction") == 0)).select("anomaly_score")
    parts = {r["q"]: r["value"] for r in quantiles(missed, ["anomaly_score"], [0.25, 0.5, 0.75]).collect()}
    return histogram(missed, "anomaly_score", bins).where("lo IS NOT NULL").withColumns(
        {name: F.lit(parts.get(q)).cast("double") for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))})

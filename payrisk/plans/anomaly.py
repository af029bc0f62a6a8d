"""Anomaly-model jobs: preparation, isolation-forest training, the tuning search, promotion, stability,
the model registry, and scoring of service requests.

Every job that needs the prepared split writes it once to its run folder in
the shared folder and reads it back, so the split, the scaler and the
training rows are computed once per job and survive a lost executor.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.functions.columns import severity, type_dummies
from payrisk.functions.metrics import metric_columns
from payrisk.operators import evaluate as ev
from payrisk.operators import features as fe
from payrisk.operators import iforest as ifo
from payrisk.operators import quality as qa
from payrisk.operators import sampling as sa
from payrisk.plans.common import payments
from payrisk.schema import ANOMALY_FEATURES
from payrisk.session import run_dir
from payrisk.sinks.models import ModelRegistry
from payrisk.streaming import ingest, scoring

SCALED = [f"scaled_{f}" for f in ANOMALY_FEATURES]
PREPARED_COLUMNS = ["seq", "split"] + SCALED + ["isFraud"]

# The baseline and production forests.
BASELINE = ifo.ForestParams(n_estimators=100, max_samples="auto", max_features=1.0, contamination=0.001, seed=42)
CHALLENGER = ifo.ForestParams(n_estimators=300, max_samples="50000", max_features=1.0, contamination=0.005, seed=42)

# The tuning search: pass 1 crosses contamination (outer) with tree counts (inner) at auto samples and all
# features; pass 2 crosses sample sizes with feature shares at pass 1's winner, without the default pair.
PASS1_CONTAMINATION = [0.001, 0.002, 0.005, 0.01]
PASS1_TREES = [100, 200, 300]
PASS2_SAMPLES = ["auto", "10000", "50000"]
PASS2_FEATURES = [1.0, 0.8, 0.6]


def prepare(spark: SparkSession, base: str, out_dir: str, seed: int = 42,
            write_splits: bool = False) -> tuple[DataFrame, fe.Scaler]:
    """Cleans, deduplicates, scales and splits payments; writes and returns the prepared table.

    Also writes the scaler (means and scales with feature order) under
    ``out_dir`` and, with ``write_splits``, the four tables of train and test
    features and labels.
    """
    rows = qa.dedupe_records(qa.scorable(payments(spark, base)))
    # The cleaned features are written once: the scaler and the split's passes all read them back
    # instead of repeating the deduplication shuffle.
    clean_path = os.path.join(out_dir, "clean_features")
    fe.anomaly_features(rows, keep=["seq", "isFraud"]).write.mode("overwrite").parquet(clean_path)
    feats = spark.read.parquet(clean_path)
    scaler = fe.fit_scaler(feats)
    scaled = scaler.apply(feats, keep=["seq", "isFraud"])
    split = sa.stratified_split(scaled, "isFraud", "seq", 0.2, seed).select(*PREPARED_COLUMNS)
    path = os.path.join(out_dir, "prepared")
    # Forests rule out groups of rows that lie close together, so these share a file.
    ifo.dealt_by_position(split, scaled, SCALED, "seq", seed).write.mode("overwrite").partitionBy("split").parquet(path)
    prepared = spark.read.parquet(path).select(*PREPARED_COLUMNS)
    if write_splits:
        write_split_tables(prepared, out_dir)
    fe.scaler_table(spark, scaler).coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, "scaler"))
    return prepared, scaler


def write_split_tables(prepared: DataFrame, out_dir: str) -> None:
    """Train and test features and labels as four tables keyed by seq."""
    for part in ("train", "test"):
        rows = prepared.filter(F.col("split") == part)
        rows.select("seq", *SCALED).write.mode("overwrite").parquet(os.path.join(out_dir, f"{part}_features"))
        rows.select("seq", "isFraud").write.mode("overwrite").parquet(os.path.join(out_dir, f"{part}_labels"))


def prepare_anomaly_training(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """seq, split, the ten scaled features and isFraud for every kept payment."""
    prepared, _ = prepare(spark, base, out_dir or run_dir(spark, "prepare_anomaly_training"), write_splits=True)
    return prepared


def fit(prepared: DataFrame, params: ifo.ForestParams, out_dir: str, name: str,
        with_offset: bool = True) -> tuple[ifo.Forest, DataFrame]:
    """Fits a forest on the prepared training rows; its node table is written under ``out_dir``."""
    forest, nodes = next(grow(prepared, [params], out_dir, name))
    if with_offset:
        set_offset(prepared, forest)
    return forest, nodes


def grow(prepared: DataFrame, params: list[ifo.ForestParams], out_dir: str, name: str) -> Iterator[tuple[ifo.Forest, DataFrame]]:
    """Forests without an offset, grown in one pass over the prepared training rows, and their written node tables."""
    train = prepared.filter(F.col("split") == "train")
    path = os.path.join(out_dir, "nodes", name)
    grown = ifo.fit_nodes_of_all(train, SCALED, params, "seq", train.count(), path)
    written = prepared.sparkSession.read.parquet(path)
    return ((ifo.Forest.from_nodes(nodes, p, SCALED, psi, depth), ifo.one_forest(written, i))
            for i, (p, (nodes, psi, depth)) in enumerate(zip(params, grown)))


def set_offset(prepared: DataFrame, forest: ifo.Forest) -> None:
    forest.offset = ifo.forest_offset(prepared.filter(F.col("split") == "train"), forest, forest.params.contamination)


def test_predictions(prepared: DataFrame, forest: ifo.Forest) -> DataFrame:
    """seq, anomaly_score, prediction and isFraud for the test rows."""
    test = prepared.filter(F.col("split") == "test")
    return ifo.score(test, forest).select("seq", "anomaly_score", "prediction", "isFraud")


def test_flags(prepared: DataFrame, forest: ifo.Forest) -> DataFrame:
    """seq, prediction and isFraud for the test rows, for metrics that need no scores."""
    test = prepared.filter(F.col("split") == "test")
    k = forest.params.n_estimators
    raw = ifo.raw_scores(test, forest, [k], [ifo.path_limit(forest.offset, forest.psi)], ["seq", "isFraud"])
    return raw.select("seq", F.when(F.col(f"raw{k}") - F.lit(forest.offset) < 0, 1).otherwise(0).alias("prediction"), "isFraud")


def metrics_dict(preds: DataFrame, prediction: str = "prediction") -> dict:
    m = ev.binary_metrics(ev.confusion_counts(preds, {"model": prediction})).first().asDict()
    m.pop("predictor")
    return m


def isolation_forest_training(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Fits the baseline forest on the training split and scores the test split.

    Writes the split tables and the scaler, saves the model (parameters, feature order, scaler, test metrics) to the
    registry, reloads it and checks that the reloaded model scores a sample of
    test rows identically, and writes the predictions table.
    """
    out_dir = out_dir or run_dir(spark, "isolation_forest_training")
    prepared, scaler = prepare(spark, base, out_dir, write_splits=True)
    forest, nodes = fit(prepared, BASELINE, out_dir, "baseline")
    path = os.path.join(out_dir, "predictions")
    test_predictions(prepared, forest).write.mode("overwrite").parquet(path)
    preds = spark.read.parquet(path)
    registry = ModelRegistry(spark, os.path.join(out_dir, "models"))
    version = registry.save_forest("isolation_forest", forest, nodes, scaler, metrics_dict(preds))
    reloaded, _, _ = registry.load_forest("isolation_forest", version)
    check = prepared.filter(F.col("split") == "test").limit(5)
    a = ifo.score(check, forest).select("seq", "anomaly_score")
    b = ifo.score(check, reloaded).select("seq", F.col("anomaly_score").alias("reloaded"))
    if a.join(b, "seq").filter(F.col("anomaly_score") != F.col("reloaded")).count():
        raise RuntimeError("the reloaded model scores differently from the saved one")
    return preds


def score_threshold_curve(spark: SparkSession, base: str, scored: DataFrame | None = None) -> DataFrame:
    """Recall, precision and false alarms at every cut of the anomaly score.

    This job and the next take the rows that the training job returned; without them they train first.
    """
    return ev.threshold_curve(scored or isolation_forest_training(spark, base))


def missed_fraud_scores(spark: SparkSession, base: str, scored: DataFrame | None = None) -> DataFrame:
    """How far above the decision boundary the missed frauds score."""
    return ev.missed_score_spread(scored or isolation_forest_training(spark, base))


def _experiment_metrics(counts: DataFrame) -> DataFrame:
    m = metric_columns()
    return counts.select(
        "predictor", *[F.round(m[k], 6).alias("f1_score" if k == "f1" else k) for k in ("accuracy", "precision", "recall", "f1")],
        F.col("tp").alias("true_positives"), F.col("fn").alias("false_negatives"),
        F.col("fp").alias("false_positives"), F.col("tn").alias("true_negatives"),
        (F.col("tp") + F.col("fp")).alias("predicted_frauds"))


EXPERIMENT_SCHEMA = ("model_id string, contamination double, n_estimators int, max_samples string, "
                     "max_features double")
EXPERIMENT_COLUMNS = ["model_id", "contamination", "n_estimators", "max_samples", "max_features", "accuracy",
                      "precision", "recall", "f1_score", "true_positives", "false_negatives", "false_positives",
                      "true_negatives", "predicted_frauds"]


def _pick_best(rows: list) -> object:
    return sorted(rows, key=lambda r: (-r["recall"], -r["f1_score"], r["model_id"]))[0]


def tuning_experiments(spark: SparkSession, prepared: DataFrame, out_dir: str, second_pass: bool = True) -> DataFrame:
    """The twenty-configuration search on prepared rows; without ``second_pass``, its first twelve.

    Pass 1 needs one fit: forests of 100 and 200 trees are the first trees of
    the 300-tree forest (all draws come from seed and tree number), and the
    contamination only moves the offset. So the 300-tree forest is walked once
    and its path lengths after 100, 200 and 300 trees give all twelve models.
    Pass 2 grows the forests of all remaining configurations in one pass over the rows.
    """
    top = max(PASS1_TREES)
    forest, _ = fit(prepared, replace(BASELINE, n_estimators=top), out_dir, "pass1", with_offset=False)
    raws = [f"raw{k}" for k in PASS1_TREES]
    # Rows that no contamination can flag need no exact score; should the limits be too low, all rows get one.
    limits = ifo.short_path_limits(prepared.filter(F.col("split") == "train"), forest, PASS1_TREES, max(PASS1_CONTAMINATION))
    for name, limit in (("pass1_scores", limits), ("pass1_all_scores", None)):
        path = os.path.join(out_dir, name)
        ifo.raw_scores(prepared, forest, PASS1_TREES, limit, ["split", "isFraud"]).write.mode("overwrite").parquet(path)
        walked = spark.read.parquet(path)
        known = walked.filter(F.col("split") == "train")
        short = known.filter(F.least(*raws) < 0)
        offsets = ifo.score_offsets(short, raws, PASS1_CONTAMINATION, known.count())
        if offsets:
            break
    configs, predictors, i = [], {}, 1
    for c in PASS1_CONTAMINATION:
        for k in PASS1_TREES:
            mid = f"M{i:02d}"
            configs.append((mid, c, k, "auto", 1.0))
            predictors[mid] = F.when(F.col(f"raw{k}") - F.lit(offsets[(f"raw{k}", c)]) < 0, 1).otherwise(0)
            i += 1
    test = walked.filter(F.col("split") == "test")
    pass1 = _experiment_metrics(ev.confusion_counts(test, predictors)).collect()
    best1 = _pick_best([{**r.asDict(), "model_id": r["predictor"]} for r in pass1])
    c_best = dict((m[0], m[1]) for m in configs)[best1["model_id"]]
    k_best = dict((m[0], m[2]) for m in configs)[best1["model_id"]]
    rows = [(r["predictor"],) + tuple(r[c] for c in EXPERIMENT_COLUMNS[5:]) for r in pass1]
    second = [(ms, mf) for ms in PASS2_SAMPLES for mf in PASS2_FEATURES if second_pass and (ms, mf) != ("auto", 1.0)]
    grown = grow(prepared, [ifo.ForestParams(k_best, ms, mf, c_best, BASELINE.seed) for ms, mf in second], out_dir, "pass2") if second else ()
    for (ms, mf), (f2, _) in zip(second, grown):
        mid = f"M{i:02d}"
        set_offset(prepared, f2)
        configs.append((mid, c_best, k_best, ms, mf))
        r = _experiment_metrics(ev.confusion_counts(test_flags(prepared, f2), {mid: "prediction"})).first()
        rows.append((mid,) + tuple(r[c] for c in EXPERIMENT_COLUMNS[5:]))
        i += 1
    cfg = spark.createDataFrame(configs, EXPERIMENT_SCHEMA)
    res = spark.createDataFrame(rows, "model_id string, accuracy double, precision double, recall double, "
                                      "f1_score double, true_positives bigint, false_negatives bigint, "
                                      "false_positives bigint, true_negatives bigint, predicted_frauds bigint")
    table = cfg.join(res, "model_id").select(*EXPERIMENT_COLUMNS)
    path = os.path.join(out_dir, "experiments")
    table.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def isolation_forest_tuning(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The twenty-model search with each configuration's test metrics.

    The best configuration (highest recall, then F1, then lowest id) is fitted
    again and saved to the registry with its scaler.
    """
    out_dir = out_dir or run_dir(spark, "isolation_forest_tuning")
    prepared, scaler = prepare(spark, base, out_dir)
    table = tuning_experiments(spark, prepared, out_dir)
    best = _pick_best([r.asDict() for r in table.collect()])
    params = ifo.ForestParams(best["n_estimators"], best["max_samples"], best["max_features"], best["contamination"],
                              BASELINE.seed)
    forest, nodes = fit(prepared, params, out_dir, "best")
    ModelRegistry(spark, os.path.join(out_dir, "models")).save_forest(
        "isolation_forest", forest, nodes, scaler, {k: best[k] for k in ("accuracy", "precision", "recall", "f1_score")})
    return table


def _experiments(spark: SparkSession, base: str, second_pass: bool = True) -> DataFrame:
    out_dir = run_dir(spark, "tuning_experiments")
    return tuning_experiments(spark, prepare(spark, base, out_dir)[0], out_dir, second_pass)


def best_experiment(spark: SparkSession, base: str, experiments: DataFrame | None = None) -> DataFrame:
    """The experiment with the highest recall, then the highest F1, then the smallest id.

    This job and the next two take a table that the tuning job returned; without one they run the search.
    """
    return ((experiments or _experiments(spark, base))
            .orderBy(F.desc("recall"), F.desc("f1_score"), "model_id").limit(1)
            .select("model_id", "contamination", "n_estimators", "max_samples", "max_features", "recall",
                    "f1_score"))


def rank_experiments(spark: SparkSession, base: str, experiments: DataFrame | None = None) -> DataFrame:
    """Every experiment ranked by recall, ties by model id."""
    # Twenty rows: a window over one partition is fine here.
    w = Window.orderBy(F.desc("recall"), "model_id")
    return (experiments or _experiments(spark, base)).select(
        "model_id", "recall", "f1_score", F.row_number().over(w).cast("int").alias("rank"))


def recall_by_contamination(spark: SparkSession, base: str, experiments: DataFrame | None = None) -> DataFrame:
    """Recall of each pass-1 contamination for 100, 200 and 300 trees."""
    t = (experiments or _experiments(spark, base, second_pass=False)).filter(F.col("model_id") <= "M12")
    return (t.groupBy("contamination").pivot("n_estimators", PASS1_TREES).agg(F.first("recall"))
             .toDF("contamination", *[f"trees_{k}" for k in PASS1_TREES]))


def _compare(spark: SparkSession, base: str, out_dir: str):
    prepared, scaler = prepare(spark, base, out_dir)
    fb, nb = fit(prepared, BASELINE, out_dir, "baseline")
    fc, nc = fit(prepared, CHALLENGER, out_dir, "challenger")
    test = prepared.filter(F.col("split") == "test")
    both = ifo.score_flagged(ifo.score_flagged(test, fb).select("seq", "isFraud", *SCALED, F.col("prediction").alias("baseline")),
                             fc).select("seq", "isFraud", "baseline", F.col("prediction").alias("challenger"))
    counts = ev.confusion_counts(both, {"baseline": "baseline", "challenger": "challenger"})
    return prepared, scaler, (fb, nb), (fc, nc), ev.binary_metrics(counts)


PROMOTED = "production"  # the registry name whose newest version is the promoted model


def model_promotion(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Baseline against challenger on the test rows; the challenger is promoted when its recall is at least
    the baseline's. Checks the challenger's stability over three refits and saves the promoted model."""
    out_dir = out_dir or run_dir(spark, "model_promotion")
    prepared, scaler, (fb, nb), (fc, nc), metrics = _compare(spark, base, out_dir)
    rows = metrics.collect()
    by = {r["predictor"]: r for r in rows}
    promote = by["challenger"]["recall"] >= by["baseline"]["recall"]
    stability = _stability(prepared, CHALLENGER, [42, 42, 42], out_dir)
    winner, nodes, name = (fc, nc, "challenger") if promote else (fb, nb, "baseline")
    m = {k: by[name][k] for k in ("accuracy", "precision", "recall", "f1", "tp", "fp", "fn", "tn")}
    m["stable"] = bool(stability.filter(F.col("metric") == "recall").first()["stable"])
    ModelRegistry(spark, os.path.join(out_dir, "models")).save_forest(PROMOTED, winner, nodes, scaler, m)
    return metrics.select(
        F.col("predictor").alias("model"), "accuracy", "precision", "recall", "f1", "tp", "fp", "fn", "tn",
        ((F.col("predictor") == "challenger") == F.lit(promote)).alias("promoted"))


def _stability(prepared: DataFrame, params: ifo.ForestParams, seeds: list[int], out_dir: str) -> DataFrame:
    """mean and population std of recall, precision and f1 over one new fit for each of ``seeds``.

    Every refit draws its samples and grows its trees. Refits that end with the same trees score all rows alike, so
    the rows are scored once for them.
    """
    spark = prepared.sparkSession
    runs, scored = [], []
    for f, _ in grow(prepared, [replace(params, seed=seed) for seed in seeds], out_dir, "stability"):
        m = next((m for other, m in scored if f.same_trees(other)), None)
        if m is None:
            set_offset(prepared, f)
            m = metrics_dict(test_flags(prepared, f))
            scored.append((f, m))
        runs.append((m["recall"], m["precision"], m["f1"]))
    df = spark.createDataFrame(runs, "recall double, precision double, f1 double")
    agg = df.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("std")).alias(c)
                   for c in ("recall", "precision", "f1")])
    long = agg.select(F.inline(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(f"{c}.mean").alias("mean"),
                                                  F.col(f"{c}.std").alias("std")) for c in ("recall", "precision", "f1")])))
    stable = agg.select((F.col("recall.std") == 0).alias("stable")).first()["stable"]
    return long.withColumn("stable", F.lit(bool(stable)))


def model_stability(spark: SparkSession, base: str, seeds: list[int] | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Refits the production forest (default: three times with seed 42) and measures metric spread."""
    out_dir = out_dir or run_dir(spark, "model_stability")
    prepared, _ = prepare(spark, base, out_dir)
    return _stability(prepared, CHALLENGER, seeds or [42, 42, 42], out_dir)


def model_registry(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Saves the baseline and production forests as versions of the registry, reloads each and checks
    that it scores the test rows as saved, and describes every version."""
    out_dir = out_dir or run_dir(spark, "model_registry")
    prepared, scaler = prepare(spark, base, out_dir)
    registry = ModelRegistry(spark, os.path.join(out_dir, "models"))
    test = prepared.filter(F.col("split") == "test")
    for params, tag in ((BASELINE, "baseline"), (CHALLENGER, "challenger")):
        forest, nodes = fit(prepared, params, out_dir, tag)
        path = os.path.join(out_dir, "predictions", tag)  # written once: the metrics and the check both read them
        test_predictions(prepared, forest).write.parquet(path)
        preds = spark.read.parquet(path)
        version = registry.save_forest("isolation_forest", forest, nodes, scaler, metrics_dict(preds))
        reloaded, _, _ = registry.load_forest("isolation_forest", version)
        again = ifo.score(test, reloaded).select("seq", F.col("anomaly_score").alias("again"))
        if preds.join(again, "seq").filter(F.col("anomaly_score") != F.col("again")).limit(1).count():
            raise RuntimeError(f"version {version} scores differently after reloading")
    return registry.describe()


ALERT_COLUMNS = ["transaction_id", "event_time", "detection_time", "type", "amount", "oldbalanceOrg",
                 "newbalanceOrig", "oldbalanceDest", "newbalanceDest", "prediction", "anomaly_score", "severity"]


def train_and_save(spark: SparkSession, base: str, params: ifo.ForestParams, out_dir: str, name: str) -> ModelRegistry:
    """Fits a forest on the payments and saves it with its scaler as ``name``; returns the registry."""
    prepared, scaler = prepare(spark, base, out_dir)
    forest, nodes = fit(prepared, params, out_dir, name)
    registry = ModelRegistry(spark, os.path.join(out_dir, "models"))
    registry.save_forest(name, forest, nodes, scaler)
    return registry


def stream_scoring(spark: SparkSession, base: str, out_dir: str | None = None, registry: ModelRegistry | None = None,
                   model: str = PROMOTED) -> DataFrame:
    """Scores the message topic as a stream with the production forest; returns the alert store.

    Serves the newest version of ``model`` in ``registry``. Without a registry,
    a forest (300 trees, 50,000 samples, contamination 0.005) is first fitted
    on the prepared payments. The topic is read as a stream with a declared
    schema and processed until caught up; alerts are upserted into the store
    and each batch's counters are written to the progress table, all under
    ``out_dir`` with the stream's checkpoint.
    """
    out_dir = out_dir or run_dir(spark, "stream_scoring")
    forest, scaler, _ = (registry or train_and_save(spark, base, CHALLENGER, out_dir, model)).load_forest(model)
    source = ingest.file_message_stream(spark, base, "payment_messages")
    scoring.run_scoring(source, forest, scaler, out_dir)
    return scoring.alerts(spark, out_dir).select(*ALERT_COLUMNS)


def stream_scoring_progress(spark: SparkSession, base: str, out_dir: str | None = None, registry: ModelRegistry | None = None,
                            model: str = PROMOTED) -> DataFrame:
    """What the stream scorer did in each of its batches; the table under ``out_dir`` is one that the stream reports read."""
    out_dir = out_dir or run_dir(spark, "stream_scoring")
    stream_scoring(spark, base, out_dir, registry, model)
    return scoring.progress(spark, out_dir)


def score_history(rows: DataFrame, forest: ifo.Forest, scaler: fe.Scaler) -> DataFrame:
    """``seq``, ``scored``, ``anomaly_score``, ``prediction`` and ``severity``; null where a row cannot be scored."""
    usable = rows.withColumn("scored", F.coalesce(qa.is_valid_transaction() & qa.complete_numbers(), F.lit(False)))
    dummies = type_dummies("type")
    scaled = usable.withColumns({f"scaled_{f}": F.when(F.col("scored"), (dummies.get(f, F.col(f)).cast("double") - F.lit(m)) / F.lit(s))
                                 for f, m, s in zip(scaler.features, scaler.means, scaler.scales)}).select("seq", "scored", *SCALED)
    done = ifo.score(ifo.dealt_by_position(scaled, scaled.filter("scored"), SCALED), forest)  # similar rows walk the trees together
    flagged = F.when(F.col("scored"), F.col("prediction"))
    return done.select("seq", "scored", F.when(F.col("scored"), F.col("anomaly_score")).alias("anomaly_score"),
                       flagged.cast("int").alias("prediction"), F.when(flagged == 1, severity("anomaly_score", -0.8, -0.4)).alias("severity"))


def score_payment_history(spark: SparkSession, base: str, registry: ModelRegistry | None = None, model: str = PROMOTED,
                          version: int | None = None) -> DataFrame:
    """Scores every payment with the promoted forest and grades those it flags; fits nothing.

    Serves ``version`` of ``model`` in ``registry``, by default the newest. Without a registry, the promotion job runs first.
    """
    if registry is None:
        out_dir = run_dir(spark, "model_promotion")
        model_promotion(spark, base, out_dir)
        registry = ModelRegistry(spark, os.path.join(out_dir, "models"))
    forest, scaler, manifest = registry.load_forest(model, version)
    if forest.features != SCALED or scaler is None or scaler.features != ANOMALY_FEATURES:
        raise ValueError(f"{model} was saved with other features or another order: {forest.features}")
    return score_history(payments(spark, base), forest, scaler).withColumns(
        {"model": F.lit(manifest["name"]), "version": F.lit(str(manifest["version"]))})

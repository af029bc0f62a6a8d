"""The supervised track: encoded, gap-filled payments and MLlib classifiers.

Training rows are the payments without whole-record repeats, with gaps filled
from earlier rows in file order, and the transaction type replaced by its
alphabetical code. The classifiers are MLlib models with MLlib's own persistence;
the random forest is grown by :func:`payrisk.operators.forests.fit_random_forest`.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.operators import features as fe
from payrisk.operators import quality as qa
from payrisk.schema import DATA_COLUMNS, SUPERVISED_FEATURES
from payrisk.session import written


def filled_rows(payments: DataFrame) -> DataFrame:
    """Payments without whole-record repeats, each gap filled from earlier rows in file order.

    Rows still holding a gap after filling (gaps before the first value) are dropped.
    """
    # Written once: the filling reads these rows for its ranges, for each range's last values and to fill them.
    deduped = written(qa.dedupe_records(payments).select("seq", *DATA_COLUMNS), "distinct_payments")
    return qa.forward_fill(deduped, "seq", list(DATA_COLUMNS)).dropna(subset=DATA_COLUMNS)


def encoded_rows(filled: DataFrame, vocab: DataFrame) -> DataFrame:
    """seq, the eight supervised features and the label for filled rows, type replaced by its code."""
    coded = fe.label_encode(filled, vocab, "type", "type_code")
    return coded.select("seq", *[F.col(c).cast("double").alias(c) for c in SUPERVISED_FEATURES],
                        F.col("isFraud").cast("double").alias("label"))


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=SUPERVISED_FEATURES, outputCol="features", handleInvalid="skip")


def random_forest(num_trees: int = 50, seed: int = 42, max_depth: int = 16, max_bins: int = 128):
    """The parameters of a random forest close to a fully grown one: sqrt(d) features per split, deep trees, fine bins."""
    return RandomForestClassifier(numTrees=num_trees, seed=seed, maxDepth=max_depth, maxBins=max_bins,
                                  featureSubsetStrategy="sqrt", cacheNodeIds=True, maxMemoryInMB=1024,
                                  labelCol="label", featuresCol="features")


def logistic_regression(n: int, c: float = 1.0, max_iter: int = 1000):
    """L2 logistic regression on unscaled features with penalty 1 / (C n), i.e. C on the summed loss."""
    return LogisticRegression(maxIter=max_iter, regParam=1.0 / (c * max(n, 1)), elasticNetParam=0.0,
                              standardization=False, labelCol="label", featuresCol="features")


def with_confidence(scored: DataFrame) -> DataFrame:
    """Adds 0/1 prediction and confidence (the larger class probability, 4 places)."""
    return scored.withColumns({
        "prediction": F.col("prediction").cast("int"),
        "confidence": F.round(F.array_max(vector_to_array("probability")), 4)})

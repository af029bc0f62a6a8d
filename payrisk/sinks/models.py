"""A versioned model registry on the shared file system.

Each saved model is a folder ``<root>/<name>/v<version>`` holding a one-line
JSON manifest (kind, parameters, feature order, scaler, metrics, creation
time) and, for an isolation forest, its node table as Parquet. Versions only
ever grow; nothing is overwritten. The manifest is written last: a version
exists for readers once its manifest is complete.
"""

from __future__ import annotations

import json
import os
import time
from dataclasses import asdict

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegressionModel, RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators.features import Scaler
from payrisk.operators.iforest import Forest, ForestParams

CLASSIFIERS = {c.__name__: c for c in (RandomForestClassificationModel, LogisticRegressionModel)}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dir(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _numbers(self, name: str) -> list[int]:
        return sorted(int(d[1:]) for d in list_dir(self.spark, os.path.join(self.root, name))
                      if d.startswith("v") and d[1:].isdigit())

    def versions(self, name: str) -> list[int]:
        """The versions that are completely written."""
        return [v for v in self._numbers(name)
                if "_SUCCESS" in list_dir(self.spark, os.path.join(self.root, name, f"v{v}", "manifest"))]

    def _next(self, name: str) -> int:
        """A number that no version has, not even one whose writing was cut off."""
        return (self._numbers(name) or [0])[-1] + 1

    def _manifest(self, path: str, manifest: dict) -> None:
        self.spark.createDataFrame([(json.dumps(manifest, sort_keys=True),)], "value string") \
            .coalesce(1).write.text(os.path.join(path, "manifest"))

    def save_forest(self, name: str, forest: Forest, nodes: DataFrame, scaler: Scaler | None = None,
                    metrics: dict | None = None) -> int:
        """Saves a forest's node table and manifest as the next version; returns the version."""
        version = self._next(name)
        path = os.path.join(self.root, name, f"v{version}")
        nodes.write.parquet(os.path.join(path, "nodes"))
        self._manifest(path, {
            "kind": "isolation_forest", "name": name, "version": version, "created": time.time(),
            "params": asdict(forest.params), "features": forest.features, "psi": forest.psi,
            "max_depth": forest.max_depth, "offset": forest.offset,
            "scaler": None if scaler is None else {"features": scaler.features, "means": scaler.means,
                                                   "scales": scaler.scales},
            "metrics": metrics or {}})
        return version

    def manifest(self, name: str, version: int | None = None) -> dict:
        version = version or self.versions(name)[-1]
        path = os.path.join(self.root, name, f"v{version}", "manifest")
        return json.loads(self.spark.read.text(path).first()["value"])

    def load_forest(self, name: str, version: int | None = None) -> tuple[Forest, Scaler | None, dict]:
        m = self.manifest(name, version)
        nodes = self.spark.read.parquet(os.path.join(self.root, name, f"v{m['version']}", "nodes")).toArrow().to_pandas()
        forest = Forest.from_nodes(nodes, ForestParams(**m["params"]), m["features"], m["psi"], m["max_depth"],
                                   m["offset"])
        sc = m.get("scaler")
        scaler = Scaler(sc["features"], sc["means"], sc["scales"]) if sc else None
        return forest, scaler, m

    def save_classifier(self, name: str, model: Model, vocabulary: DataFrame, features: list[str], metrics: dict | None = None) -> int:
        """Saves an MLlib classifier with the type vocabulary that encodes its input as the next version; returns the version."""
        version = self._next(name)
        path = os.path.join(self.root, name, f"v{version}")
        model.write().save(os.path.join(path, "model"))
        vocabulary.coalesce(1).write.parquet(os.path.join(path, "vocabulary"))
        params = {p.name: str(model.getOrDefault(p)) for p in model.params if model.isDefined(p)}
        self._manifest(path, {"kind": type(model).__name__, "name": name, "version": version, "created": time.time(), "params": params,
                              "features": features, "path": os.path.join(path, "model"), "vocabulary": os.path.join(path, "vocabulary"),
                              "metrics": metrics or {}})
        return version

    def load_classifier(self, name: str, version: int | None = None) -> tuple[Model, DataFrame, dict]:
        """The model, its type vocabulary and its manifest."""
        m = self.manifest(name, version)
        return CLASSIFIERS[m["kind"]].load(m["path"]), self.spark.read.parquet(m["vocabulary"]), m

    def save_manifest(self, name: str, manifest: dict) -> int:
        """Saves a model described by its manifest only (for models stored elsewhere, such as MLlib's)."""
        version = self._next(name)
        self._manifest(os.path.join(self.root, name, f"v{version}"),
                       {**manifest, "name": name, "version": version, "created": time.time()})
        return version

    def describe(self) -> DataFrame:
        """One row per saved model version: name, version, kind, parameters, features, scaler and metrics."""
        rows = []
        for name in sorted(list_dir(self.spark, self.root)):
            for v in self.versions(name):
                m = self.manifest(name, v)
                rows.append((name, v, m.get("kind"), json.dumps(m.get("params"), sort_keys=True),
                             m.get("features"), json.dumps(m.get("scaler"), sort_keys=True),
                             json.dumps(m.get("metrics"), sort_keys=True), float(m.get("created", 0.0))))
        schema = ("name string, version int, kind string, params string, features array<string>, scaler string, "
                  "metrics string, created double")
        return self.spark.createDataFrame(rows, schema).withColumn("created", F.timestamp_seconds("created"))

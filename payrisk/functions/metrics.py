"""Binary classification metrics from confusion-matrix cells, as columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrisk.functions.columns import ratio


def precision(tp: Column, fp: Column) -> Column:
    return ratio(tp, tp + fp)


def recall(tp: Column, fn: Column) -> Column:
    return ratio(tp, tp + fn)


def f1(p: Column, r: Column) -> Column:
    return ratio(F.lit(2.0) * p * r, p + r)


def accuracy(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    return ratio(tp + tn, tp + fp + fn + tn)


def metric_columns(tp: str = "tp", fp: str = "fp", fn: str = "fn", tn: str = "tn") -> dict[str, Column]:
    """accuracy, precision, recall and f1 over the four count columns; 0 on a zero denominator."""
    TP, FP, FN, TN = (F.col(c) for c in (tp, fp, fn, tn))
    p, r = precision(TP, FP), recall(TP, FN)
    return {"accuracy": accuracy(TP, FP, FN, TN), "precision": p, "recall": r, "f1": f1(p, r)}

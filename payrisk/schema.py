"""Declared schemas and the fixed vocabularies every job shares."""

from __future__ import annotations

from pyspark.sql import types as T

# The five transaction types of the payment simulator, in alphabetical order.
TRANSACTION_TYPES = ["CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER"]

# Types that get a 0/1 column in the anomaly model; CASH_IN is the dropped base level.
DUMMY_TYPES = ["CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER"]

BALANCE_COLUMNS = ["oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]

# The eleven data columns of a transaction, in file order.
DATA_COLUMNS = [
    "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
    "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud",
]

# Columns a row needs to be scored: the step, the amount and the four balances.
REQUIRED_NUMBERS = ["step", "amount"] + BALANCE_COLUMNS

# The anomaly model's ten inputs, in model order.
ANOMALY_FEATURES = ["step", "amount"] + BALANCE_COLUMNS + [f"type_{t}" for t in DUMMY_TYPES]

# The supervised model's eight inputs, in model order.
SUPERVISED_FEATURES = ["step", "type_code", "amount"] + BALANCE_COLUMNS + ["isFlaggedFraud"]

DERIVED_FEATURES = [
    "origin_balance_diff", "dest_balance_diff", "amount_balance_ratio",
    "account_drained", "high_value_txn",
]

# Business rule: a transfer strictly above this amount is suspicious.
HIGH_VALUE_THRESHOLD = 200000.0

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("nameOrig", T.StringType()),
    T.StructField("oldbalanceOrg", T.DoubleType()),
    T.StructField("newbalanceOrig", T.DoubleType()),
    T.StructField("nameDest", T.StringType()),
    T.StructField("oldbalanceDest", T.DoubleType()),
    T.StructField("newbalanceDest", T.DoubleType()),
    T.StructField("isFraud", T.IntegerType()),
    T.StructField("isFlaggedFraud", T.IntegerType()),
])

# Payments as stored: a file-position key followed by the eleven data columns.
PAYMENTS_SCHEMA = T.StructType([T.StructField("seq", T.LongType())] + TRANSACTION_SCHEMA.fields)

# A stream message: the transaction plus an id and an ISO-8601 event time, all nullable.
STREAM_EVENT_SCHEMA = T.StructType(
    TRANSACTION_SCHEMA.fields
    + [T.StructField("transaction_id", T.StringType()), T.StructField("timestamp", T.StringType())]
)

# The raw message table as a broker delivers it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

ALERT_COLUMNS = [
    "transaction_id", "event_time", "detection_time", "type", "amount",
    "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
    "prediction", "anomaly_score", "severity",
]

ALERT_SCHEMA = T.StructType([
    T.StructField("alert_id", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("detection_time", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("oldbalanceOrg", T.DoubleType()),
    T.StructField("newbalanceOrig", T.DoubleType()),
    T.StructField("oldbalanceDest", T.DoubleType()),
    T.StructField("newbalanceDest", T.DoubleType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("anomaly_score", T.DoubleType()),
    T.StructField("severity", T.StringType()),
])

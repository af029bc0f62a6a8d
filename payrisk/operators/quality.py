"""Validation and cleaning of transaction tables.

Each function takes and returns a DataFrame. Filters and projections are narrow
transforms; the only shuffles are the deduplication (one hash aggregate on the
record) and the forward fill (a window per seq range plus a small carry table).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.functions.columns import is_number, known_type
from payrisk.schema import BALANCE_COLUMNS, DATA_COLUMNS, REQUIRED_NUMBERS, TRANSACTION_SCHEMA
from payrisk.session import allow_duplicate_json_keys
from payrisk.sources.messages import parse_json_object


def is_valid_transaction() -> Column:
    """True for a non-null amount >= 0, all four balances and a known type.

    NaN amounts pass (NaN >= 0 holds in Spark), as do zero amounts, negative
    balances and a null step; the stream scorer drops those later.
    """
    cond = F.col("amount").isNotNull() & (F.col("amount") >= 0) & known_type("type")
    for c in BALANCE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def valid_transactions(df: DataFrame) -> DataFrame:
    """The rows that are valid transactions."""
    return df.filter(is_valid_transaction())


def complete_numbers() -> Column:
    """True when the step, the amount and the four balances are all numbers."""
    cond = F.lit(True)
    for c in REQUIRED_NUMBERS:
        cond = cond & is_number(c)
    return cond


def scorable(df: DataFrame) -> DataFrame:
    """Rows a model can score: valid and with every required number present."""
    return valid_transactions(df).filter(complete_numbers())


def reject_reason() -> Column:
    """The first required number that is null or NaN, or null when none is."""
    return F.coalesce(*[F.when(~is_number(c), F.lit(c)) for c in REQUIRED_NUMBERS])


def mark_incomplete(df: DataFrame) -> DataFrame:
    """Adds ``reason`` (first missing number) and ``kept`` (no reason)."""
    return (df.withColumn("reason", reject_reason())
              .withColumn("kept", F.col("reason").isNull()))


def reject_counts(marked: DataFrame) -> DataFrame:
    """Rejected rows per reason, from :func:`mark_incomplete` output."""
    return marked.filter(~F.col("kept")).groupBy("reason").count()


def dedupe_records(df: DataFrame, key: str = "seq", columns: list[str] = DATA_COLUMNS) -> DataFrame:
    """One row per group of identical records, the one with the smallest ``key``.

    Records compare on ``columns``; null equals null and NaN equals NaN, as in
    Spark's grouping. The kept row's values are returned unchanged. Only keys
    are aggregated, so groups are hashed, not sorted.
    """
    doubles = [c for c in columns if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))]
    # Grouping turns -0.0 into 0.0, so the first row with -0.0 is remembered; its inverse is negative.
    negative_zero = {c: (F.col(c) == 0) & (F.pow(c, F.lit(-1.0)) < 0) for c in doubles}
    found = df.groupBy(*columns).agg(
        F.when(F.count_if(F.col(key).isNull()) == 0, F.min(key)).alias("_key"),
        *[F.min(F.when(is_so, F.col(key))).alias(f"_negative_{c}") for c, is_so in negative_zero.items()])
    return found.select(F.col("_key").alias(key), *[
        F.when(F.col(f"_negative_{c}") == F.col("_key"), F.lit(-0.0).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
        if c in doubles else F.col(c) for c in columns])


def duplicate_summary(df: DataFrame, columns: list[str] = DATA_COLUMNS) -> DataFrame:
    """rows, distinct_records and duplicates (rows beyond the first of each record)."""
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_records"),
    ).withColumn("duplicates", F.col("rows") - F.col("distinct_records"))


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString().lower()


def schema_report(spark: SparkSession, df: DataFrame, required: T.StructType = TRANSACTION_SCHEMA,
                  ignore: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per required column: its type and position in ``df`` and whether both fit.

    A column is ok when present, of the required type, and placed after every
    earlier required column and before every later one. Only the schema is
    read; no Spark job runs.
    """
    actual = [f for f in df.schema.fields if f.name not in ignore]
    where = {f.name: (i + 1, _type_name(f.dataType)) for i, f in enumerate(actual)}
    names = [f.name for f in required.fields]
    rows = []
    for pos, field in enumerate(required.fields, start=1):
        got = where.get(field.name)
        ok = got is not None and got[1] == _type_name(field.dataType)
        if ok:
            before = [where[n][0] for n in names[: pos - 1] if n in where]
            after = [where[n][0] for n in names[pos:] if n in where]
            ok = all(b < got[0] for b in before) and all(a > got[0] for a in after)
        rows.append((field.name, pos, got[1] if got else None, got[0] if got else None, ok))
    schema = "column string, position int, actual_type string, actual_position int, ok boolean"
    return spark.createDataFrame(rows, schema)


class SchemaMismatch(ValueError):
    """The table does not have the required columns, types or order."""


def assert_schema(df: DataFrame, required: T.StructType = TRANSACTION_SCHEMA,
                  ignore: tuple[str, ...] = ("seq",)) -> None:
    """Fails before any job runs when a required column is absent, mistyped or out of order."""
    actual = [f for f in df.schema.fields if f.name not in ignore]
    where = {f.name: (i, _type_name(f.dataType)) for i, f in enumerate(actual)}
    problems = []
    last = -1
    for field in required.fields:
        got = where.get(field.name)
        if got is None:
            problems.append(f"{field.name}: missing")
            continue
        if got[1] != _type_name(field.dataType):
            problems.append(f"{field.name}: {got[1]} instead of {_type_name(field.dataType)}")
        if got[0] < last:
            problems.append(f"{field.name}: out of order")
        last = max(last, got[0])
    if problems:
        raise SchemaMismatch("; ".join(problems))


def forward_fill(df: DataFrame, order: str, columns: list[str], rows_per_range: int = 1 << 18) -> DataFrame:
    """Fill each null (and NaN) in ``columns`` from the nearest earlier row by ``order``.

    Nulls before the first value stay null. The table is cut into ranges of
    ``order``; each range is filled with a window of its own, so no task ever
    holds more than one range. The last value of each range is carried across
    the small per-range table (one row per range) and joined back.
    """
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    clean = df.select(*[
        F.when(~F.isnan(c), F.col(c)).alias(c) if c in doubles and c in columns else F.col(c)
        for c in df.columns
    ])
    stats = clean.agg(F.min(order).alias("lo"), F.max(order).alias("hi"),
                      F.count(F.lit(1)).alias("n")).first()
    if stats["n"] == 0:
        return clean
    lo, hi, n = int(stats["lo"]), int(stats["hi"]), int(stats["n"])
    ranges = max(1, -(-n // rows_per_range))
    width = max(1, -(-(hi - lo + 1) // ranges))
    ranged = clean.withColumn("_range", F.floor((F.col(order) - F.lit(lo)) / F.lit(width)).cast("long"))

    within = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    filled = ranged.select(
        *[F.last(c, ignorenulls=True).over(within).alias(c) if c in columns else F.col(c)
          for c in clean.columns], "_range")

    # Last non-null value of each column in each range: one row per range.
    tails = ranged.groupBy("_range").agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_tail_{c}")
        for c in columns])
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = tails.select("_range", *[
        F.last(f"_tail_{c}", ignorenulls=True).over(earlier).alias(f"_carry_{c}") for c in columns])
    out = filled.join(F.broadcast(carried) if ranges <= 100_000 else carried, "_range", "left")
    return out.select(*[
        F.coalesce(F.col(c), F.col(f"_carry_{c}")).alias(c) if c in columns else F.col(c)
        for c in clean.columns])


# --- scoring requests -------------------------------------------------------

def json_kind(v: Column, key: str) -> Column:
    """The JSON kind of ``key`` in the variant object ``v``: BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, STRING, VOID (JSON null), OBJECT<...> or ARRAY<...>; null when absent."""
    return F.schema_of_variant(F.variant_get(v, f"$.{key}", "variant"))


def is_json_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")


def validate_json_features(df: DataFrame, body: str, required: list[str],
                           expand_type: bool = True) -> DataFrame:
    """Checks each JSON body against the required feature names.

    When a body has a ``type`` key, it is replaced by the ``type_*`` dummies
    among ``required`` (1 for the matching name, else 0), which then count as
    present numbers. Adds parsed, missing, extra, wrong_type (sorted arrays,
    empty when the body is not a JSON object) and valid. With duplicate keys
    the last one wins. Keeps the parsed variant as ``_v`` for later steps.
    """
    allow_duplicate_json_keys(df.sparkSession)
    dummies = [k for k in required if k.startswith("type_")]
    out = df.withColumn("_v", parse_json_object(F.col(body)))
    parsed = F.col("_v").isNotNull()
    keys = F.array_distinct(F.json_object_keys(F.col(body)))
    has_type = F.array_contains(keys, "type") if expand_type else F.lit(False)
    without_type = F.array_remove(keys, "type")
    eff_keys = F.when(has_type, F.array_union(without_type, F.array(*[F.lit(k) for k in dummies]))
                      if dummies else without_type).otherwise(keys)
    req = F.array(*[F.lit(k) for k in required])
    wrong = []
    for k in required:
        bad = json_kind(F.col("_v"), k).isNotNull() & ~(
            is_json_number(json_kind(F.col("_v"), k)) | (json_kind(F.col("_v"), k) == "BOOLEAN"))
        if k in dummies:
            bad = bad & ~has_type
        wrong.append(F.when(bad, F.lit(k)))
    empty = F.array().cast("array<string>")
    out = out.withColumn("parsed", parsed)
    out = out.withColumn("_keys", F.when(F.col("parsed"), eff_keys).otherwise(empty))
    out = out.withColumns({
        "missing": F.when(F.col("parsed"), F.array_sort(F.array_except(req, F.col("_keys")))).otherwise(empty),
        "extra": F.when(F.col("parsed"), F.array_sort(F.array_except(F.col("_keys"), req))).otherwise(empty),
        "wrong_type": F.when(F.col("parsed"), F.array_sort(F.filter(F.array(*wrong), lambda x: x.isNotNull())))
                       .otherwise(empty),
    })
    out = out.withColumn("valid", F.col("parsed") & (F.size("missing") == 0) & (F.size("wrong_type") == 0))
    return out.drop("_keys")


def request_features(df: DataFrame, required: list[str]) -> DataFrame:
    """The required features of valid bodies as doubles (booleans as 0/1; type expanded)."""
    cols = {}
    for k in required:
        if k.startswith("type_"):
            name = k[len("type_"):]
            given = F.try_variant_get(F.col("_v"), f"$.{k}", "double")
            cols[k] = F.when(F.col("_v_type").isNotNull() | F.col("_has_type"),
                             F.when(F.col("_v_type") == name, 1.0).otherwise(0.0)).otherwise(given)
        else:
            cols[k] = F.try_variant_get(F.col("_v"), f"$.{k}", "double")
    return (df.withColumn("_has_type", F.array_contains(F.json_object_keys(F.col("body")), "type"))
              .withColumn("_v_type", F.try_variant_get(F.col("_v"), "$.type", "string"))
              .withColumns(cols))

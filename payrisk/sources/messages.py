"""Stream messages: decoding raw payloads and encoding transactions as messages.

Everything here is a column projection, so it runs unchanged on a batch
DataFrame (a landed topic) and on a streaming one (``readStream``).

Decoding is strict about JSON kinds: integers only from JSON integers in int
range (``1.0`` is not an integer), numbers only from JSON numbers (``"5"`` is
not a number) and text only from JSON strings. Spark's ``from_json`` applies
the numeric rules but turns any token into text, while a variant keeps each
value's kind but stores ``1.0`` as an integer. So the payload is read both
ways: the variant decides whether it is an object and whether a text field
holds a JSON string; ``from_json`` supplies the numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.schema import DATA_COLUMNS, STREAM_EVENT_SCHEMA
from payrisk.operators.partitioning import spread
from payrisk.session import allow_duplicate_json_keys

EVENT_FIELDS = [f.name for f in STREAM_EVENT_SCHEMA.fields]
TEXT_FIELDS = [f.name for f in STREAM_EVENT_SCHEMA.fields if isinstance(f.dataType, T.StringType)]

# ISO-8601 with seconds, an optional fraction and a zone offset or Z.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def payload_text(value: str | Column = "value") -> Column:
    """The message bytes as UTF-8 text, invalid bytes replaced by U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def parse_event_time(ts: str | Column = "timestamp") -> Column:
    """ISO-8601 text with an offset or Z as a timestamp; anything else gives null."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.when(c.rlike(ISO_INSTANT), F.try_to_timestamp(c))


def parse_json_object(text: Column) -> Column:
    """The one JSON object that ``text`` holds, as a variant; null for anything else.

    The parser stops after a first value, so the text is parsed as the first element of a list whose second is the
    text's own digest. Nothing but one whole value leaves the digest in second place.
    """
    digest = F.md5(text.cast("binary"))
    held = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    first = F.variant_get(held, "$[0]", "variant")
    return F.when((F.try_variant_get(held, "$[1]", "string") == digest) & F.schema_of_variant(first).startswith("OBJECT"), first)


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns, parse_ok, the thirteen event fields and event_time, one row per message.

    The payload is parsed into columns of its own first, so that every field is taken from one parse.
    """
    keep = ["partition", "offset"] if keep is None else keep
    allow_duplicate_json_keys(messages.sparkSession)
    decoded = messages.select(*keep, payload_text("value").alias("_text"))
    if not messages.isStreaming:
        decoded = spread(decoded)
    parsed = decoded.select(*keep, parse_json_object(F.col("_text")).alias("_object"),
                            F.from_json("_text", STREAM_EVENT_SCHEMA, {"allowNonNumericNumbers": "false"}).alias("_typed"))
    is_object = F.col("_object").isNotNull()

    def field(name: str) -> Column:
        if name not in TEXT_FIELDS:
            return F.when(is_object, F.col(f"_typed.{name}"))
        kind = F.schema_of_variant(F.variant_get("_object", f"$.{name}", "variant"))
        return F.when(kind == "STRING", F.variant_get("_object", f"$.{name}", "string"))

    return parsed.select(*keep, is_object.alias("parse_ok"), *[field(name).alias(name) for name in EVENT_FIELDS]).withColumn(
        "event_time", parse_event_time("timestamp"))


def encode_transactions(df: DataFrame, id_seed: str, key: str = "seq") -> DataFrame:
    """(key, value): each row as a JSON message with a transaction id and a publish time.

    The eleven data fields come first, in table order; NaN and null become JSON
    null and numbers keep their exact value. ``transaction_id`` is a UUID-shaped
    digest of (id_seed, key), so a retried task regenerates the same ids and a
    resend cannot duplicate a delivered message under a new id; distinct keys
    give distinct ids. ``timestamp`` is the UTC publish time.
    """
    digest = F.md5(F.concat_ws(":", F.lit(id_seed), F.col(key).cast("string")))
    tx_id = F.concat_ws("-", digest.substr(1, 8), digest.substr(9, 4), digest.substr(13, 4),
                        digest.substr(17, 4), digest.substr(21, 12))
    # The UTC wall clock rendered in the session's zone, whatever that zone is.
    utc_now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    now = F.date_format(utc_now, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    fields = [F.when(~F.isnan(c), F.col(c)).alias(c) if c in doubles else F.col(c) for c in DATA_COLUMNS]
    body = F.struct(*fields, tx_id.alias("transaction_id"), now.alias("timestamp"))
    return df.select(key, F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))

"""Decoding topic messages and turning them into hashtag occurrences.

Deliveries sharing a ``message_id`` are one message; only the earliest delivery
counts.  Payloads are UTF-8 JSON (invalid bytes become U+FFFD) and are decoded
strictly: unknown keys at any depth, wrongly shaped values, and a missing user,
hashtag list or hashtag text all reject the message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from chirpline.functions import strict_json as J
from chirpline.functions.pinning import pin

_LONLAT = {"lon": "number", "lat": "number"}
MESSAGE_SPEC = {
    "usr": "text",
    "tstamp": "text",
    "tweet": "text",
    "hashtags": ("array", {"text": "text"}),
    "mentions": ("array", {"screen_name": "text"}),
    "location": {"geolocated": "boolean", "coordinates": _LONLAT},
    "lang": "text",
    "place": {
        "name": "text",
        "full_name": "text",
        "country_code": "text",
        "place_type": "text",
        "bounding_box": {"coordinates": ("array", _LONLAT), "type": "text"},
    },
}

#: Finds, in the schema of a message, text fields that hold a number, or numbers and texts.
_NUMBER_FOR_TEXT = r"\b(usr|tstamp|tweet|text|screen_name|lang|name|country_code): (BIGINT|DOUBLE|FLOAT|DECIMAL|VARIANT)"

SPAM_PREFIX = "tmj_"

DECODED_COLUMNS = [
    "message_id", "publish_time", "usr", "tstamp", "tweet", "hashtags", "mentions",
    "geolocated", "lon", "lat", "lang", "place_name", "country_code",
]


def payload_text(payload: Column) -> Column:
    """Payload bytes as text, invalid UTF-8 sequences replaced by U+FFFD."""
    return F.call_function("make_valid_utf8", payload.cast("string"))


def first_deliveries(envelopes: DataFrame) -> DataFrame:
    """One row per message_id: its earliest delivery (by received_at, then payload)."""
    earliest = F.min(F.struct("received_at", "publish_time", "payload")).alias("first")
    return envelopes.groupBy("message_id").agg(earliest).select(
        "message_id",
        F.col("first.payload").alias("payload"),
        F.col("first.publish_time").alias("publish_time"),
        F.col("first.received_at").alias("received_at"),
    )


def decode(envelopes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode every envelope's payload; ``reason`` is null for decoded messages.

    Output columns are those of :data:`DECODED_COLUMNS` plus ``received_at``,
    ``payload`` and ``reason``.
    """
    keep = keep or []
    texts_only = pin(
        envelopes, payload_text(F.col("payload")), "_text", "message_id", "publish_time", "received_at", "payload", *keep
    )
    shaped = pin(pin(texts_only, J.parse(F.col("_text")), "_v"), J.kind(F.col("_v")), "_kind")
    # Nearly all messages have the right shape and no number for a text, which one look at their kind tells.
    plain = F.col("_kind").rlike(f"^{J.shape_pattern(MESSAGE_SPEC, text='STRING')}$")
    parsed = pin(shaped, F.coalesce(plain, F.lit(False)), "_plain")
    # A number where text is expected keeps its digits as written; few messages hold one.
    quoted = F.when(~F.col("_plain") & F.col("_kind").rlike(_NUMBER_FOR_TEXT), J.parse(J.quote_numbers(F.col("_text"))))
    staged = pin(parsed, F.coalesce(quoted, F.col("_v")), "_t")
    v, t = F.col("_v"), F.col("_t")

    def texts(path: str, key: str) -> Column:
        return F.transform(J.value_of(t, path, "array<variant>"), lambda e: J.value_of(e, f"$.{key}", "string"))

    usr, hashtags = J.value_of(t, "$.usr", "string"), texts("$.hashtags", "text")
    missing = usr.isNull() | hashtags.isNull() | F.exists(hashtags, lambda text: text.isNull())
    # Only messages without the right shape are searched for what is wrong.
    fits = F.col("_plain") | F.coalesce(F.col("_kind").rlike(f"^{J.shape_pattern(MESSAGE_SPEC)}$"), F.lit(False))
    # Within a function's argument, the long search stays out of the code that Spark generates for every row.
    wrong = F.get(F.transform(F.array(v), lambda node: (
        F.when(~J.is_object(node), F.lit("malformed"))
        .when(J.unknown_key(node, MESSAGE_SPEC), F.lit("unknown_key"))
        .when(J.wrong_shape(node, MESSAGE_SPEC), F.lit("wrong_shape"))
    )), 0)
    reason = F.coalesce(F.when(~fits, wrong), F.when(missing, F.lit("missing_field")))

    return staged.select(
        "message_id", "publish_time", "received_at", "payload", *keep,
        usr.alias("usr"),
        J.value_of(t, "$.tstamp", "string").alias("tstamp"),
        J.value_of(t, "$.tweet", "string").alias("tweet"),
        hashtags.alias("hashtags"),
        texts("$.mentions", "screen_name").alias("mentions"),
        J.value_of(v, "$.location.geolocated", "boolean").alias("geolocated"),
        J.value_of(v, "$.location.coordinates.lon", "double").alias("lon"),
        J.value_of(v, "$.location.coordinates.lat", "double").alias("lat"),
        J.value_of(t, "$.lang", "string").alias("lang"),
        J.value_of(t, "$.place.name", "string").alias("place_name"),
        J.value_of(t, "$.place.country_code", "string").alias("country_code"),
        reason.alias("reason"),
    )


def decoded(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("reason").isNull())


def quarantined(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("reason").isNotNull()).select(
        "message_id", "publish_time", "received_at", "payload", "reason"
    )


def is_spam(usr: Column, prefix: str = SPAM_PREFIX) -> Column:
    """Literal, case-sensitive prefix test (``_`` is not a wildcard)."""
    return usr.startswith(F.lit(prefix))


def filter_spam_users(messages: DataFrame, prefix: str = SPAM_PREFIX) -> DataFrame:
    return messages.where(~is_spam(F.col("usr"), prefix))


def explode_hashtags(messages: DataFrame, *carry: str) -> DataFrame:
    """One row per hashtag occurrence (repeats kept; an empty list emits nothing)."""
    return messages.select(*carry, F.explode("hashtags").alias("hashtag"))

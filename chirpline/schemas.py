"""Declared schemas.  Every reader uses one of these; no schema is ever inferred."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The twelve archive positions, in order.
ARCHIVE_FIELDS = [
    "key", "tweetid", "content", "usr", "tstamp", "longitude", "latitude",
    "geolocated", "language", "place", "favourites", "sentiment",
]

LOCATION = StructType(
    [
        StructField("longitude", DoubleType()),
        StructField("latitude", DoubleType()),
        StructField("geolocated", BooleanType()),
    ]
)

# The typed tweet table (loaded, external and temporary views all use it).
TWEET_TABLE = StructType(
    [
        StructField("key", StringType()),
        StructField("tweetid", LongType()),
        StructField("content", StringType()),
        StructField("usr", StringType()),
        StructField("tstamp", TimestampType()),
        StructField("location", LOCATION),
        StructField("language", StringType()),
        StructField("place", StringType()),
        StructField("favourites", LongType()),
        StructField("sentiment", DoubleType()),
    ]
)

# Excerpt rows stored as query results.
EXCERPT = StructType(
    [
        StructField("usr", StringType()),
        StructField("tstamp", TimestampType()),
        StructField("content", StringType()),
    ]
)

# Result rows of the popular-hashtags stream; all columns are required.
HASHTAG_COUNT = StructType(
    [
        StructField("hashtag", StringType(), nullable=False),
        StructField("count", LongType(), nullable=False),
        StructField("timestamp", TimestampType(), nullable=False),
    ]
)

# The message topic as delivered to a consumer.
ENVELOPE = StructType(
    [
        StructField("message_id", LongType()),
        StructField("payload", BinaryType()),
        StructField("publish_time", TimestampType()),
        StructField("received_at", TimestampType()),
    ]
)

LONLAT = StructType([StructField("lon", DoubleType()), StructField("lat", DoubleType())])

# The message carried in an envelope payload.
MESSAGE = StructType(
    [
        StructField("usr", StringType()),
        StructField("tstamp", StringType()),
        StructField("tweet", StringType()),
        StructField("hashtags", ArrayType(StructType([StructField("text", StringType())]))),
        StructField("mentions", ArrayType(StructType([StructField("screen_name", StringType())]))),
        StructField("location", StructType(
            [
                StructField("geolocated", BooleanType()),
                StructField("coordinates", LONLAT),
            ]
        )),
        StructField("lang", StringType()),
        StructField("place", StructType(
            [
                StructField("name", StringType()),
                StructField("full_name", StringType()),
                StructField("country_code", StringType()),
                StructField("place_type", StringType()),
                StructField("bounding_box", StructType(
                    [
                        StructField("coordinates", ArrayType(LONLAT)),
                        StructField("type", StringType()),
                    ]
                )),
            ]
        )),
    ]
)

# A raw status as landed from the live feed.
STATUS = StructType(
    [
        StructField("status_id", LongType()),
        StructField("created_at", TimestampType()),
        StructField("user", StructType(
            [
                StructField("screen_name", StringType()),
                StructField("followers_count", LongType()),
            ]
        )),
        StructField("text", StringType()),
        StructField("lang", StringType()),
        StructField("entities", StructType(
            [
                StructField("hashtags", ArrayType(StructType(
                    [StructField("text", StringType()), StructField("indices", ArrayType(IntegerType()))]
                ))),
                StructField("user_mentions", ArrayType(StructType(
                    [StructField("screen_name", StringType()), StructField("indices", ArrayType(IntegerType()))]
                ))),
            ]
        )),
        StructField("coordinates", StructType(
            [StructField("type", StringType()), StructField("coordinates", ArrayType(DoubleType()))]
        )),
        StructField("place", StructType(
            [
                StructField("name", StringType()),
                StructField("full_name", StringType()),
                StructField("country_code", StringType()),
                StructField("place_type", StringType()),
                StructField("bounding_box", StructType(
                    [
                        StructField("type", StringType()),
                        StructField("coordinates", ArrayType(ArrayType(ArrayType(DoubleType())))),
                    ]
                )),
            ]
        )),
    ]
)

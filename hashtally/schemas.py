"""Declared schemas of the tables the jobs read and write.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 columns of a post, in export order.  Fields of a CSV record bind to them by
# position.
TWEET_FIELDS = [
    ("id", T.StringType()),
    ("user_name", T.StringType()),
    ("user_location", T.StringType()),
    ("user_description", T.StringType()),
    ("user_created", T.TimestampType()),
    ("user_followers", T.LongType()),
    ("user_friends", T.LongType()),
    ("user_favourites", T.LongType()),
    ("user_verified", T.BooleanType()),
    ("date", T.TimestampType()),
    ("text", T.StringType()),
    ("hashtags", T.StringType()),
    ("source", T.StringType()),
    ("retweets", T.LongType()),
    ("favorites", T.LongType()),
    ("is_retweet", T.BooleanType()),
]
TWEET_COLUMNS = [name for name, _ in TWEET_FIELDS]
TWEET_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TWEET_FIELDS])

# The table as stored, with the UTC day it is partitioned by.
STORED_TWEET_SCHEMA = T.StructType([*TWEET_SCHEMA.fields, T.StructField("day", T.DateType(), True)])

# Author profile columns, repeated on each of an author's posts.
PROFILE_COLUMNS = [
    "user_location",
    "user_description",
    "user_created",
    "user_followers",
    "user_friends",
    "user_favourites",
    "user_verified",
]

# The counts table: one row per tag and run, every column required.
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("hashtag", T.StringType(), False),
        T.StructField("count", T.LongType(), False),
        T.StructField("timestamp", T.TimestampType(), False),
    ]
)

# The raw delivery record: the 16 fields as text plus an overflow 17th field.
RECORD_TEXT_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in TWEET_COLUMNS]
    + [T.StructField("extra", T.StringType(), True)]
)

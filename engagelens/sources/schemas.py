"""Declared schemas of every input and of the landed API bodies.

Reading with a declared schema means a missing field reads as null instead of
changing the inferred type, and Parquet only decodes the declared columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

OWNER = T.StructType([
    T.StructField("mid", T.StringType()),
    T.StructField("name", T.StringType()),
])

STAT = T.StructType([
    T.StructField("view", T.LongType()),
    T.StructField("like", T.LongType()),
    T.StructField("coin", T.LongType()),
    T.StructField("favorite", T.LongType()),
    T.StructField("share", T.LongType()),
    T.StructField("reply", T.LongType()),
    T.StructField("danmaku", T.LongType()),
])

# Crawled records carry three more counters than the clean tables use.
RAW_STAT = T.StructType(STAT.fields + [
    T.StructField("now_rank", T.IntegerType()),
    T.StructField("his_rank", T.IntegerType()),
    T.StructField("dislike", T.LongType()),
])

# One crawled video record.
VIDEO_RAW = T.StructType([
    T.StructField("bvid", T.StringType()),
    T.StructField("aid", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("desc", T.StringType()),
    T.StructField("pubdate", T.LongType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("owner", OWNER),
    T.StructField("stat", RAW_STAT),
    T.StructField("tname", T.StringType()),
    T.StructField("tid", T.IntegerType()),
    T.StructField("_source", T.StringType()),
    T.StructField("crawled_at", T.TimestampType()),
])

RAW_COMMENT = T.StructType([
    T.StructField("rpid", T.StringType()),
    T.StructField("uid", T.StringType()),
    T.StructField("uname", T.StringType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("ctime", T.LongType()),
    T.StructField("like", T.LongType()),
    T.StructField("rcount", T.LongType()),
    T.StructField("message", T.StringType()),
])

# One crawled comment document: all fetched replies of one video.
COMMENT_RAW = T.StructType([
    T.StructField("bvid", T.StringType()),
    T.StructField("aid", T.LongType()),
    T.StructField("comments", T.ArrayType(RAW_COMMENT)),
    T.StructField("crawled_at", T.TimestampType()),
])

COMMENT_PROBS = T.StructType([
    T.StructField("rpid", T.LongType()),
    T.StructField("model_id", T.StringType()),
    T.StructField("bvid", T.StringType()),
    T.StructField("probs", T.ArrayType(T.DoubleType())),
    T.StructField("chunk", T.IntegerType()),
    T.StructField("scored_at", T.TimestampType()),
])

API_PAYLOAD = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("request_key", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

ANALYZE_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

CRAWL_LEDGER = T.StructType([T.StructField("line", T.StringType())])

TID_CATEGORY = T.StructType([
    T.StructField("tid", T.IntegerType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("category", T.StringType()),
])

TID_RANGE = T.StructType([
    T.StructField("lo", T.IntegerType()),
    T.StructField("hi", T.IntegerType()),
    T.StructField("category", T.StringType()),
])

TABLES = {
    "video_raw": VIDEO_RAW,
    "comment_raw": COMMENT_RAW,
    "comment_probs": COMMENT_PROBS,
    "api_payload": API_PAYLOAD,
    "analyze_request": ANALYZE_REQUEST,
    "crawl_ledger": CRAWL_LEDGER,
    "tid_category": TID_CATEGORY,
    "tid_range": TID_RANGE,
}

# Envelope of every API response.  ``code`` and ``data`` are read as raw text:
# a non-integer code marks the body corrupt, and ``data`` is parsed again with
# the schema of its response kind.
ENVELOPE = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])

LISTING_DATA = T.StructType([
    T.StructField("list", T.ArrayType(T.StructType([
        T.StructField("bvid", T.StringType()),
        T.StructField("aid", T.LongType()),
        T.StructField("title", T.StringType()),
    ]))),
])

DETAIL_DATA = T.StructType([
    T.StructField("bvid", T.StringType()),
    T.StructField("aid", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("desc", T.StringType()),
    T.StructField("pubdate", T.LongType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("owner", OWNER),
    T.StructField("stat", STAT),
    T.StructField("tname", T.StringType()),
    T.StructField("tid", T.IntegerType()),
])

REPLY = T.StructType([
    T.StructField("rpid", T.LongType()),
    T.StructField("mid", T.LongType()),
    T.StructField("ctime", T.LongType()),
    T.StructField("like", T.LongType()),
    T.StructField("rcount", T.LongType()),
    T.StructField("content", T.StructType([T.StructField("message", T.StringType())])),
    T.StructField("member", T.StructType([
        T.StructField("uname", T.StringType()),
        T.StructField("level_info", T.StructType([
            T.StructField("current_level", T.IntegerType()),
        ])),
    ])),
])

REPLIES_DATA = T.StructType([T.StructField("replies", T.ArrayType(REPLY))])

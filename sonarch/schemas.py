"""Declared schemas of the landed tables and of the JSON documents they carry."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 audio features, in the order that fixes the vector layout.
AUDIO_FEATURES = [
    "danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo", "time_signature", "duration_ms",
]
AUDIO_TYPES = {
    "danceability": T.DoubleType(), "energy": T.DoubleType(), "key": T.IntegerType(),
    "loudness": T.DoubleType(), "mode": T.IntegerType(), "speechiness": T.DoubleType(),
    "acousticness": T.DoubleType(), "instrumentalness": T.DoubleType(), "liveness": T.DoubleType(),
    "valence": T.DoubleType(), "tempo": T.DoubleType(), "time_signature": T.IntegerType(),
    "duration_ms": T.LongType(),
}
# Columns whose nulls make a catalog line unusable for feature work.
FEATURE_INPUTS = ["popularity", "year"] + AUDIO_FEATURES
# Key of "the same catalog line content": names and ids are not part of it.
DEDUPE_KEY = ["popularity", "year", "genre"] + AUDIO_FEATURES
# The 15 numeric feature columns of the features table.
SCALED_FEATURES = ["popularity", "year_encoded"] + AUDIO_FEATURES

CATALOG = T.StructType(
    [
        T.StructField("src_order", T.LongType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("genre", T.StringType()),
    ]
    + [T.StructField(c, AUDIO_TYPES[c]) for c in AUDIO_FEATURES]
)
CATALOG_COLUMNS = [f.name for f in CATALOG.fields]

TRACK_VECTORS = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]
)

PLAYLIST_DOCS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("playlist_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

CHART_STORE = T.StructType(
    [
        T.StructField("playlist_id", T.StringType()),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

LOOKUP_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_ids", T.ArrayType(T.StringType())),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

TRACK_COLUMNS = [
    "track_id", "track_name", "track_url", "track_preview_url", "track_popularity",
    "track_image_url", "track_release_year", "artist_id",
]
TRACK_STORE = T.StructType(
    [
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("track_url", T.StringType()),
        T.StructField("track_preview_url", T.StringType()),
        T.StructField("track_popularity", T.IntegerType()),
        T.StructField("track_image_url", T.StringType()),
        T.StructField("track_release_year", T.IntegerType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

ARTIST_COLUMNS = [
    "artist_id", "artist_name", "artist_popularity", "artist_image_url", "artist_followers", "artist_url",
]
ARTIST_STORE = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("artist_popularity", T.IntegerType()),
        T.StructField("artist_image_url", T.StringType()),
        T.StructField("artist_followers", T.LongType()),
        T.StructField("artist_url", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

AUDIO_FEATURES_STORE = T.StructType(
    [T.StructField("track_id", T.StringType())]
    + [T.StructField(c, AUDIO_TYPES[c]) for c in AUDIO_FEATURES]
    + [T.StructField("updated_at", T.TimestampType())]
)

LOOKUP_QUEUE = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_ids", T.ArrayType(T.StringType())),
        T.StructField("failures", T.ArrayType(T.IntegerType())),
    ]
)

SERVICE_RECORDS = T.StructType([T.StructField(name, T.StringType()) for name in ("record_id", "kind", "body")])

TABLE_SCHEMAS = {
    "lookup_queue": LOOKUP_QUEUE,
    "service_records": SERVICE_RECORDS,
    "audio_features_store": AUDIO_FEATURES_STORE,
    "catalog_tracks": CATALOG,
    "track_vectors": TRACK_VECTORS,
    "playlist_docs": PLAYLIST_DOCS,
    "chart_store": CHART_STORE,
    "lookup_responses": LOOKUP_RESPONSES,
    "track_store": TRACK_STORE,
    "artist_store": ARTIST_STORE,
}

# ---- JSON documents (only the fields the jobs read) -------------------------

IMAGES = T.ArrayType(T.StructType([T.StructField("url", T.StringType())]))

TRACK_DOC = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("preview_url", T.StringType()),
        T.StructField("external_urls", T.StructType([T.StructField("spotify", T.StringType())])),
        T.StructField(
            "artists",
            T.ArrayType(T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])),
        ),
        T.StructField(
            "album",
            T.StructType(
                [
                    T.StructField("release_date", T.StringType()),
                    T.StructField("release_date_precision", T.StringType()),
                    T.StructField("images", IMAGES),
                ]
            ),
        ),
    ]
)

PLAYLIST_DOC = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField(
            "tracks",
            T.StructType([T.StructField("items", T.ArrayType(T.StructType([T.StructField("track", TRACK_DOC)])))]),
        ),
    ]
)

TRACK_BATCH_DOC = T.StructType([T.StructField("tracks", T.ArrayType(TRACK_DOC))])

ARTIST_DOC = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("followers", T.StructType([T.StructField("total", T.LongType())])),
        T.StructField("images", IMAGES),
        T.StructField("external_urls", T.StructType([T.StructField("spotify", T.StringType())])),
    ]
)
ARTIST_BATCH_DOC = T.StructType([T.StructField("artists", T.ArrayType(ARTIST_DOC))])

AUDIO_FEATURE_DOC = T.StructType(
    [T.StructField("id", T.StringType())] + [T.StructField(c, AUDIO_TYPES[c]) for c in AUDIO_FEATURES]
)
AUDIO_BATCH_DOC = T.StructType([T.StructField("audio_features", T.ArrayType(AUDIO_FEATURE_DOC))])

CHART_DOC = T.StructType(
    [
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("track_id", T.StringType()),
                        T.StructField("track_rank", T.IntegerType()),
                        T.StructField("status", T.StringType()),
                    ]
                )
            ),
        )
    ]
)

# Lookup endpoints and the array of entries each response body carries.
ENDPOINT_ENTRIES = {"tracks": "tracks", "artists": "artists", "audio-features": "audio_features"}

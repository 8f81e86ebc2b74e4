"""Table specifications of the music-activity warehouse.

Each staging column carries its Spark type and, for bounded text, its width
in characters.  The star tables are described by their DDL column lists.  The
music-specific column names live here and in ``plans.star``; every operator
elsewhere takes column names as arguments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    width: int | None = None  # maximum length in characters, for text


def _s(name: str, width: int | None = None) -> Column:
    return Column(name, T.StringType(), width)


# staging_events: one activity-log record; the JSON keys equal these names.
STAGING_EVENTS: tuple[Column, ...] = (
    _s("artist"),
    _s("auth", 50),
    _s("firstName", 50),
    _s("gender", 1),
    Column("itemInSession", T.IntegerType()),
    _s("lastName", 50),
    Column("length", T.DecimalType(10, 6)),
    _s("level", 10),
    _s("location", 150),
    _s("method", 7),
    _s("page", 50),
    Column("registration", T.DecimalType(13, 0)),
    Column("sessionId", T.IntegerType()),
    _s("song"),
    Column("status", T.ShortType()),
    Column("ts", T.DecimalType(13, 0)),
    _s("userAgent"),
    Column("userId", T.IntegerType()),
)

# staging_songs: one song document; the JSON keys equal these names.
STAGING_SONGS: tuple[Column, ...] = (
    _s("artist_id", 18),
    Column("artist_latitude", T.DecimalType(8, 6)),
    _s("artist_location"),
    Column("artist_longitude", T.DecimalType(9, 6)),
    _s("artist_name"),
    Column("duration", T.DecimalType(10, 6)),
    Column("num_songs", T.ShortType()),
    _s("song_id", 18),
    _s("title"),
    Column("year", T.ShortType()),
)

EVENT_FIELDS: tuple[str, ...] = tuple(c.name for c in STAGING_EVENTS)
SONG_FIELDS: tuple[str, ...] = tuple(c.name for c in STAGING_SONGS)

# The eighteen log fields that identify one logged event (the landed log adds
# only its arrival time, ``landed_at``).
LOG_EVENT_FIELDS = EVENT_FIELDS


# Star schema: column name -> Spark SQL type, in table order.
SONGPLAYS_PAYLOAD = (
    ("start_time", "timestamp_ntz"),
    ("user_id", "int"),
    ("level", "string"),
    ("song_id", "string"),
    ("artist_id", "string"),
    ("session_id", "int"),
    ("location", "string"),
    ("user_agent", "string"),
)

STAR_TABLES: dict[str, tuple[tuple[str, str], ...]] = {
    "songplays": (("songplay_id", "bigint"),) + SONGPLAYS_PAYLOAD,
    "users": (
        ("user_id", "int"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("gender", "string"),
        ("level", "string"),
    ),
    "songs": (
        ("song_id", "string"),
        ("title", "string"),
        ("artist_id", "string"),
        ("year", "smallint"),
        ("duration", "decimal(10,6)"),
    ),
    "artists": (
        ("artist_id", "string"),
        ("name", "string"),
        ("location", "string"),
        ("latitude", "decimal(8,6)"),
        ("longitude", "decimal(9,6)"),
    ),
    "times": (
        ("start_time", "timestamp_ntz"),
        ("hour", "smallint"),
        ("day", "smallint"),
        ("week", "smallint"),
        ("month", "smallint"),
        ("year", "smallint"),
        ("weekday", "smallint"),
    ),
}

# Declared primary keys of the dimensions and the fact's references to them.
PRIMARY_KEYS = {"users": "user_id", "songs": "song_id", "artists": "artist_id", "times": "start_time"}
FOREIGN_KEYS = (
    ("user_id", "users", "user_id"),
    ("song_id", "songs", "song_id"),
    ("artist_id", "artists", "artist_id"),
    ("start_time", "times", "start_time"),
)

# Order in which a load appends to the star tables.
LOAD_ORDER = ("songs", "songplays", "users", "artists", "times")

LOAD_ERRORS = (
    ("load_time", "timestamp"),
    ("table_name", "string"),
    ("file_path", "string"),
    ("line_no", "int"),
    ("column_name", "string"),
    ("raw_value", "string"),
    ("reason", "string"),
)

MALFORMED_JSON = "malformed_json"
INVALID_VALUE = "invalid_value"
TOO_LONG = "too_long"

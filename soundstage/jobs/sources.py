"""Jobs that explore the raw sources: the landing-bucket listing and the
shape of the raw JSON deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions import json as J
from ..session import read_table

JSON_TYPES_IN_ORDER = ("bigint", "double", "boolean", "struct", "array")


def _objects(spark: SparkSession, folder: str) -> DataFrame:
    """Listed objects, each key once (rows with the same key are copies)."""
    return read_table(spark, folder, "object_listing").dropDuplicates(["key"])


def _prefix(key: Column) -> Column:
    return F.when(F.locate("/", key) > 0, F.substring_index(key, "/", 1)).otherwise(F.lit(""))


def source_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty objects counted and sized under each top-level prefix."""
    objs = _objects(spark, folder).where(F.col("size") > 0)
    return objs.groupBy(_prefix(F.col("key")).alias("prefix")).agg(
        F.count("*").alias("file_count"),
        F.sum("size").cast("bigint").alias("total_bytes"),
        F.max("last_modified").alias("last_modified"),
    )


def source_preview(spark: SparkSession, folder: str, prefixes=("log_data", "song_data"), n: int = 3) -> DataFrame:
    """The first ``n`` non-empty objects of each source prefix by key.

    Each prefix is a distributed top-n (per-task top-n, then a merge), so no
    task sorts a whole prefix.
    """
    objs = _objects(spark, folder).where(F.col("size") > 0).withColumn("prefix", _prefix(F.col("key")))
    parts = []
    for p in prefixes:
        top = objs.where(F.col("prefix") == p).orderBy("key").limit(n)
        parts.append(top)
    ranked = reduce(DataFrame.unionByName, parts).withColumn(
        "position", F.row_number().over(Window.partitionBy("prefix").orderBy("key")).cast("int")
    )
    return ranked.select("prefix", "position", "key", "size", "last_modified")


def log_folder_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Log files counted and sized per year and month folder."""
    pattern = r"^log_data/(\d{4})/(\d{2})/([^/]+)$"
    objs = _objects(spark, folder).where((F.col("size") > 0) & F.regexp_like("key", F.lit(pattern)))
    return objs.groupBy(
        F.regexp_extract("key", pattern, 1).cast("int").alias("year"),
        F.regexp_extract("key", pattern, 2).cast("int").alias("month"),
    ).agg(
        F.count("*").alias("files"),
        F.sum("size").cast("bigint").alias("total_bytes"),
        F.min("last_modified").alias("first_modified"),
        F.max("last_modified").alias("last_modified"),
    )


def _entries(records: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """One row per top-level key of each record that is exactly one object."""
    obj = J.parse_single_object(F.col(text_col))
    parsed = records.select(*keep, obj.alias("_obj")).where(F.col("_obj").isNotNull())
    return parsed.select(*keep, F.explode(J.object_entries(F.col("_obj"))).alias("field", "value"))


def infer_json_types(records: DataFrame, text_col: str, count_name: str) -> DataFrame:
    """Each top-level key of the records and the first JSON type (bigint,
    double, boolean, struct, array, else string) holding all its non-null
    values; every record counts, with no sampling."""
    e = _entries(records, text_col, []).select("field", J.json_kind(F.col("value")).alias("kind"))
    stats = e.groupBy("field").agg(
        F.count("*").alias(count_name),
        F.count_if(F.col("kind") == "null").alias("nulls"),
        F.count_if(F.col("kind") == "integer").alias("n_int"),
        F.count_if(F.col("kind") == "number").alias("n_num"),
        F.count_if(F.col("kind") == "boolean").alias("n_bool"),
        F.count_if(F.col("kind") == "object").alias("n_obj"),
        F.count_if(F.col("kind") == "array").alias("n_arr"),
    )
    present = F.col(count_name) - F.col("nulls")
    json_type = (
        F.when(present == 0, F.lit("string"))
        .when(F.col("n_int") == present, F.lit("bigint"))
        .when(F.col("n_int") + F.col("n_num") == present, F.lit("double"))
        .when(F.col("n_bool") == present, F.lit("boolean"))
        .when(F.col("n_obj") == present, F.lit("struct"))
        .when(F.col("n_arr") == present, F.lit("array"))
        .otherwise(F.lit("string"))
    )
    return stats.select("field", json_type.alias("json_type"), count_name, "nulls")


def infer_log_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The shape of the raw log lines, inferred from every line."""
    return infer_json_types(read_table(spark, folder, "log_lines"), "line", "lines")


def infer_song_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The shape of the song documents, inferred from every document."""
    return infer_json_types(read_table(spark, folder, "song_docs"), "body", "docs")


def event_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw log file: keys beyond the expected eighteen, and expected keys
    that lines omit, with how many lines show each."""
    lines = read_table(spark, folder, "log_lines")
    obj = J.parse_single_object(F.col("line"))
    parsed = lines.select("file_path", obj.alias("_obj")).where(F.col("_obj").isNotNull())
    keys = F.map_keys(J.object_entries(F.col("_obj")))
    expected = F.array(*[F.lit(k) for k in S.EVENT_FIELDS])
    findings = parsed.select(
        "file_path",
        F.explode(
            F.concat(
                F.transform(F.array_except(keys, expected), lambda k: F.struct(k.alias("field"), F.lit("extra").alias("kind"))),
                F.transform(F.array_except(expected, keys), lambda k: F.struct(k.alias("field"), F.lit("missing").alias("kind"))),
            )
        ).alias("f"),
    )
    return findings.groupBy("file_path", F.col("f.field").alias("field"), F.col("f.kind").alias("kind")).agg(
        F.count("*").alias("lines")
    )


# Reference SQL (DuckDB dialect) stating what the source reports return, over
# views named after the input tables.  Used to test the jobs.
_OBJECTS_SQL = """SELECT DISTINCT key, size, last_modified,
       CASE WHEN strpos(key, '/') > 0 THEN split_part(key, '/', 1) ELSE '' END AS prefix
FROM object_listing WHERE size > 0"""

SOURCE_INVENTORY_SQL = f"""
SELECT prefix, count(*) AS file_count, sum(size)::BIGINT AS total_bytes, max(last_modified) AS last_modified
FROM ({_OBJECTS_SQL}) GROUP BY prefix
"""

SOURCE_PREVIEW_SQL = f"""
SELECT prefix, CAST(position AS INTEGER) AS position, key, size, last_modified FROM (
  SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY key) AS position FROM ({_OBJECTS_SQL})
  WHERE prefix IN ('log_data', 'song_data')) WHERE position <= 3
"""

LOG_FOLDER_SIZES_SQL = f"""
SELECT CAST(regexp_extract(key, '^log_data/(\\d{{4}})/(\\d{{2}})/([^/]+)$', 1) AS INTEGER) AS year,
       CAST(regexp_extract(key, '^log_data/(\\d{{4}})/(\\d{{2}})/([^/]+)$', 2) AS INTEGER) AS month,
       count(*) AS files, sum(size)::BIGINT AS total_bytes,
       min(last_modified) AS first_modified, max(last_modified) AS last_modified
FROM ({_OBJECTS_SQL}) WHERE regexp_matches(key, '^log_data/(\\d{{4}})/(\\d{{2}})/([^/]+)$') GROUP BY 1, 2
"""

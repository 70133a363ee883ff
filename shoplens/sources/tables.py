"""The shop's tables, one parquet dataset each under a base folder.

Reads bind each table to its declared schema, so that a job never depends on
what a writer happened to infer, and so that Catalyst can prune columns and
push filters into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_VISIT_ACTION = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.StringType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", T.StringType()),
        T.StructField("order_product_ids", T.StringType()),
        T.StructField("pay_category_ids", T.StringType()),
        T.StructField("pay_product_ids", T.StringType()),
        T.StructField("city_id", T.LongType()),
    ]
)

USER_INFO = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("professional", T.StringType()),
        T.StructField("gender", T.StringType()),
    ]
)

PRODUCT_INFO = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("extend_info", T.StringType()),
    ]
)

CITY_INFO = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("area", T.StringType()),
    ]
)

AD_LOG = T.StructType(
    [
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

AD_BLACKLIST = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("listed_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

TASK_PARAMS = T.StructType(
    [
        T.StructField("task_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("task_param", T.StringType()),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "user_visit_action": USER_VISIT_ACTION,
    "user_info": USER_INFO,
    "product_info": PRODUCT_INFO,
    "city_info": CITY_INFO,
    "ad_log": AD_LOG,
    "ad_blacklist": AD_BLACKLIST,
    "task_params": TASK_PARAMS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))

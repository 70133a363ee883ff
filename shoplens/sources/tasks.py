"""Batch task parameters: a JSON object per task with optional date and age
bounds and a required target page flow.

Validation happens in Spark over the whole task table; a task is valid only
when every present field parses. Invalid tasks keep their id and flag and
nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.jsonfmt import is_json_object
from shoplens.functions.times import parse_day

# Every field is read as text: JSON numbers and strings both arrive as their
# text, so 20 and "20" are the same age bound.
_PARAM_SCHEMA = T.StructType(
    [
        T.StructField("startDate", T.StringType()),
        T.StructField("endDate", T.StringType()),
        T.StructField("startAge", T.StringType()),
        T.StructField("endAge", T.StringType()),
        T.StructField("targetPageFlow", T.StringType()),
        T.StructField("_corrupt", T.StringType()),
    ]
)

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}

_WHOLE_NUMBER = r"^\s*-?[0-9]+\s*$"


def _date_bound(text):
    """(value, ok): empty or null text is no bound; other text must be a day."""
    empty = text.isNull() | (text == "")
    value = F.when(~empty, parse_day(text))
    return value, empty | value.isNotNull()


def _age_bound(text):
    empty = text.isNull() | (text == "")
    value = F.when(~empty & text.rlike(_WHOLE_NUMBER), F.trim(text).try_cast("int"))
    return value, empty | value.isNotNull()


def validate_tasks(tasks: DataFrame) -> DataFrame:
    """One row per task: ``task_id, is_valid, start_date, end_date, start_age,
    end_age, page_flow`` (bounds null when unbounded; all null when invalid)."""
    p = F.from_json(F.col("task_param"), _PARAM_SCHEMA, _JSON_OPTIONS)
    parsed = tasks.select("task_id", "task_param", p.alias("p"))
    is_object = (
        F.col("p").isNotNull()
        & F.col("p._corrupt").isNull()
        & is_json_object(F.col("task_param"))
    )
    start_date, start_date_ok = _date_bound(F.col("p.startDate"))
    end_date, end_date_ok = _date_bound(F.col("p.endDate"))
    start_age, start_age_ok = _age_bound(F.col("p.startAge"))
    end_age, end_age_ok = _age_bound(F.col("p.endAge"))
    parts = F.transform(F.split(F.col("p.targetPageFlow"), ",", -1), lambda x: F.trim(x))
    flow = F.transform(parts, lambda x: F.when(x.rlike(r"^-?[0-9]+$"), x.try_cast("bigint")))
    flow_ok = (
        F.col("p.targetPageFlow").isNotNull()
        & (F.size(parts) >= 2)
        & F.forall(flow, lambda x: x.isNotNull())
    )
    valid = F.coalesce(
        is_object & start_date_ok & end_date_ok & start_age_ok & end_age_ok & flow_ok, F.lit(False)
    )
    out = parsed.select(
        "task_id",
        valid.alias("is_valid"),
        start_date.alias("start_date"),
        end_date.alias("end_date"),
        start_age.alias("start_age"),
        end_age.alias("end_age"),
        flow.alias("page_flow"),
    )
    keep = ["start_date", "end_date", "start_age", "end_age", "page_flow"]
    return out.select(
        "task_id", "is_valid", *[F.when(F.col("is_valid"), F.col(c)).alias(c) for c in keep]
    )


def valid_tasks(tasks: DataFrame) -> DataFrame:
    """Valid tasks only, with their bounds and flow."""
    return validate_tasks(tasks).where("is_valid").drop("is_valid")

"""CSV export of a selection, readable back with the same rows and values."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscalis.session import new_work_path

EXPORT_PREFIX = "donnees_communes_"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Options that keep values exact: quotes doubled (not backslash-escaped), white
# space kept, empty text written as "" so that it stays apart from null.
WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampFormat": TIMESTAMP_FORMAT,
    "lineSep": "\n",
}

# A quoted empty field ("") is read as this marker, then turned back into empty
# text, while an unquoted empty field is null.
_EMPTY_MARK = "\u0000"

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": _EMPTY_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    "timestampFormat": TIMESTAMP_FORMAT,
}

SCHEMA_FILE = "_schema.json"


def export_folder_name(run_date: dt.date) -> str:
    return f"{EXPORT_PREFIX}{run_date.strftime('%Y%m%d')}"


def export_csv(df: DataFrame, out_dir: str | None, run_date: dt.date) -> str:
    """Write every column of ``df`` except ``row_id`` as comma-separated part files.

    The folder is ``<out_dir>/donnees_communes_YYYYMMDD`` (under the shared
    work folder when ``out_dir`` is None); files are UTF-8 without a
    byte-order mark, with a header row. The column types are kept in a
    small JSON file beside the parts so that a reader gets the same schema.
    Returns the folder path.
    """
    spark = df.sparkSession
    base = out_dir.rstrip("/") if out_dir else new_work_path(spark, "export")
    path = f"{base}/{export_folder_name(run_date)}"
    out = df.drop("row_id") if "row_id" in df.columns else df
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    schema_json = out.schema.json()
    spark.createDataFrame([(schema_json,)], "schema string").coalesce(1).write.mode(
        "overwrite").text(f"{base}/{SCHEMA_FILE}.{export_folder_name(run_date)}")
    return path


def read_export(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read an export folder back with its recorded schema."""
    if schema is None:
        base, name = path.rstrip("/").rsplit("/", 1)
        text = spark.read.text(f"{base}/{SCHEMA_FILE}.{name}").first()[0]
        schema = T.StructType.fromJson(json.loads(text))
    df = spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
    text_cols = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c))
                           for c in text_cols})

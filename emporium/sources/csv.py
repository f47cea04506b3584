"""CSV folders: reading with several null tokens, writing that reads back equal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts that the raw CSV exports use for a missing value (pandas' defaults).
CSV_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# What a quoted empty field ("") reads as before it is turned back into empty
# text; an unquoted empty field is NULL.
_EMPTY_MARK = "\u0000\u0001"

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a CSV folder with a header, replacing what was there.

    Fields holding separators, quotes or line breaks are quoted, quotes are
    doubled, blanks are kept, NULL is an empty field and empty text is ``""``,
    so the folder reads back equal with :func:`read_csv` and the same schema.
    Timestamps are written as ``yyyy-MM-dd HH:mm:ss``.
    """
    df.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multi_line: bool = True, null_tokens=CSV_NULL_TOKENS) -> DataFrame:
    """Read a CSV file or folder with a header.

    Values are read as text, the null tokens become NULL, then the columns
    named in ``schema`` are cast to their types (``try_cast``, so a bad value
    becomes NULL); unknown columns stay text. Quoted fields may hold line
    breaks and doubled quotes when ``multi_line`` is set (which makes each file
    a single split, so it is set only where text fields need it).
    """
    raw = (
        spark.read.options(header="true", quote='"', escape='"', multiLine=str(multi_line).lower(),
                           ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                           inferSchema="false", nullValue="\u0000", emptyValue="")
        .csv(path)
    )
    declared = {f.name: f.dataType for f in schema.fields} if schema is not None else {}
    tokens = list(null_tokens)
    cols = []
    for name in raw.columns:
        c = F.col(f"`{name}`")
        c = F.when(~c.isin(tokens), c)
        target = declared.get(name)
        if target is not None and not isinstance(target, T.StringType):
            if isinstance(target, (T.TimestampNTZType, T.TimestampType)):
                c = F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT)).cast(target)
            else:
                c = c.try_cast(target)
        cols.append(c.alias(name))
    return raw.select(*cols)


def read_csv_exact(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a folder written by :func:`write_csv` with its schema.

    Only the empty field is NULL; ``""`` is empty text. Timestamps use the
    written layout.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (
        spark.read.options(header="true", quote='"', escape='"', multiLine="true",
                           ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                           nullValue="", emptyValue=_EMPTY_MARK, enforceSchema="false")
        .schema(text_schema)
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c)
        elif isinstance(f.dataType, T.TimestampNTZType):
            c = F.to_timestamp_ntz(c, F.lit(TIMESTAMP_FORMAT + "[.SSSSSS]"))
        elif isinstance(f.dataType, T.TimestampType):
            c = F.to_timestamp(c, F.lit(TIMESTAMP_FORMAT + "[.SSSSSS]"))
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)

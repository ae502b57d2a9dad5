"""CSV exports with a header row, read back by header name with declared types.

Exports follow the spreadsheet convention: a quote inside a value is escaped
by doubling it, a NULL is an empty unquoted field and an empty string is
``""``, so the two never collapse.  Surrounding spaces are kept (Spark trims
them on write by default), timestamps keep microseconds and an explicit UTC
offset, and multi-line values are allowed.

Reading matches columns by header name, not position: every field is read as
text and cast to its declared type; a non-empty field that does not parse
marks its row as rejected instead of silently becoming NULL.

Multi-line parsing (on by default, since ticket bodies may hold line breaks)
reads each file as one split, so large exports should be written as many
part files of limited length -- which is what ``write_csv`` does unless asked
for one file.
Exports known to hold no line breaks can be read with ``multi_line=False``,
which splits files by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}

WRITE_OPTIONS = {
    **CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "quoteAll": "false",
}

# On read, only an empty unquoted field is NULL; the parser reports it as this
# marker, so a quoted empty field stays an empty string.
NULL_MARKER = "\u0000null\u0000"

READ_OPTIONS = {
    **CSV_OPTIONS,
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "mode": "PERMISSIVE",
}


#: Most rows of one part file, as a multi-line file can't be split when read.
PART_ROWS = 500_000


def write_csv(df: DataFrame, path: str, single_file: bool = False, order_by=None, part_rows: int = PART_ROWS) -> None:
    """Write ``df`` as a CSV export, replacing any earlier export at ``path``.

    Part files hold at most ``part_rows`` rows each.  ``single_file`` gathers all
    rows into one part file; use it only for small reports.  With ``order_by`` the parts are range-partitioned and sorted, so
    reading the parts in name order gives the rows in order.
    """
    out = df
    if order_by is not None:
        out = out.orderBy(*order_by) if not isinstance(order_by, str) else out.orderBy(order_by)
    if single_file:
        out, part_rows = out.coalesce(1), 0
    out.write.mode("overwrite").options(**WRITE_OPTIONS).option("maxRecordsPerFile", part_rows).csv(path)


def _parse(c: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.TimestampType):
        return F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT))
    if isinstance(dtype, T.DateType):
        return F.try_to_date(c, DATE_FORMAT) if hasattr(F, "try_to_date") else F.to_date(c, DATE_FORMAT)
    return c.try_cast(dtype)


#: Holds the text of a row whose number of fields differs from the header's.
_MALFORMED = "_malformed"


def read_csv_raw(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Every column of the export as text, named by the header, and the whole row
    as ``_malformed`` where it has too few or too many fields."""
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower())
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*reader.csv(path).columns, _MALFORMED]])
    return reader.option("columnNameOfCorruptRecord", _MALFORMED).option("columnPruning", "false").schema(schema).csv(path)


def _loses_digits(c: F.Column, dtype: T.DataType) -> F.Column:
    """Whether a number has more decimal places than its declared type keeps."""
    if not isinstance(dtype, T.DecimalType):
        return F.lit(False)
    return F.coalesce(c.try_cast(T.DecimalType(38, 18)) != c.try_cast(dtype), F.lit(False))


def read_csv_checked(
    spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True
) -> DataFrame:
    """Read an export by header name into ``schema`` plus ``_rejected``: the
    names of the declared columns whose non-empty text did not parse or would
    lose decimal places, or ``_malformed`` for a row with too few or too many
    fields."""
    raw = read_csv_raw(spark, path, multi_line)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"export at {path} lacks columns {missing}")
    parsed = [_parse(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields]
    failed = [
        F.when(
            F.col(f.name).isNotNull() & (_parse(F.col(f.name), f.dataType).isNull() | _loses_digits(F.col(f.name), f.dataType)), F.lit(f.name)
        )
        for f in schema.fields
        if not isinstance(f.dataType, T.StringType)
    ]
    failed.append(F.when(F.col(_MALFORMED).isNotNull(), F.lit(_MALFORMED)))
    rejected = F.filter(F.array(*failed), lambda x: x.isNotNull())
    return raw.select(*parsed, rejected.alias("_rejected"))


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = True
) -> DataFrame:
    """Read an export by header name with declared types, keeping only rows
    that parse completely.  Without a schema, column types are inferred from
    the data (one extra pass; meant for exploring an unknown export)."""
    if schema is None:
        opts = {**READ_OPTIONS, "inferSchema": "true", "multiLine": str(multi_line).lower()}
        return spark.read.options(**opts).csv(path)
    return read_csv_checked(spark, path, schema, multi_line).where(F.size("_rejected") == 0).drop("_rejected")

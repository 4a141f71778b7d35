"""Spreadsheet exports in CSV, read with declared schemas; rows that fail their types are quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How the exports are written: header line, comma, double quotes doubled inside quoted values,
# NULL as an empty unquoted field and the empty string as "". A quoted empty field is read as this
# marker first (the reader would otherwise take it for NULL) and turned back into '' afterwards.
EMPTY_MARKER = "\u0000<empty>\u0000"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": EMPTY_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def load_csv_table(spark: SparkSession, path: str, schema: T.StructType, out: str) -> tuple[DataFrame, DataFrame]:
    """Reads CSV files with ``schema`` (never inferred) and writes them once, split by outcome.

    Rows that parse land in ``<out>/status=typed``; rows that fail their types land in
    ``<out>/status=rejected`` with their raw line. Returns (typed rows, rejected raw lines), both
    read back from what was written.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField("_corrupt_record", T.StringType())])
    raw = spark.read.schema(with_corrupt).options(**CSV_OPTIONS).csv(path)

    def restore(field: T.StructField):
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = F.when(c == EMPTY_MARKER, F.lit("")).otherwise(c)
        return c.alias(field.name)

    status = F.when(F.col("_corrupt_record").isNull(), F.lit("typed")).otherwise(F.lit("rejected"))
    parsed = raw.select(*[restore(f) for f in schema.fields], "_corrupt_record", status.alias("status"))
    parsed.write.mode("overwrite").partitionBy("status").parquet(out)
    written = spark.read.schema(T.StructType(list(with_corrupt.fields) + [T.StructField("status", T.StringType())])).parquet(out)
    good = written.filter(F.col("status") == "typed").select(*[f.name for f in schema.fields])
    bad = written.filter(F.col("status") == "rejected").select(F.col("_corrupt_record").alias("raw_line"))
    return good, bad


def write_csv_table(df: DataFrame, path: str, rows_per_file: int = 250_000) -> None:
    """Writes a table in the export format that :func:`load_csv_table` reads.

    Quoted values may hold line breaks, so one task has to read a file from its start to its end;
    ``rows_per_file`` keeps the files small enough for that.
    """
    df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).options(**WRITE_OPTIONS).csv(path)

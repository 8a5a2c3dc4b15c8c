"""Raw weekly source extracts.

Each table is the union of weekly CSV extracts kept as text, with two lineage
columns: the extract file name (whose embedded date is the extract's week) and
the record number inside that file. A (file, row) pair is one record; a row
repeated with the same lineage is a copy of that record.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldspark import catalog as C

BATCH_DATE = "batch_date"
FILE_DATE_PATTERN = r"_(\d{8})(?:_[^/]*)?\.csv$"


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str, source_format: str = "parquet") -> DataFrame:
    """A raw extract table exactly as delivered (all rows, copies included).

    `parquet`: one `<name>.parquet` table carrying `source_file` and `source_row`;
    `csv`: the weekly `<name>_<yyyymmdd>_<part>.csv` files themselves.
    """
    if source_format == "csv":
        return check_row_widths(read_csv_extracts(spark, source_dir, name), name)
    return spark.read.parquet(table_path(source_dir, name))


def check_columns(df: DataFrame, name: str) -> None:
    """Missing or unexpected columns reject the whole extract before any row is read."""
    ds = C.dataset(name)
    expected = list(ds.field_names) + list(C.LINEAGE)
    missing = [c for c in expected if c not in df.columns]
    extra = sorted(set(df.columns) - set(expected))
    if missing or extra:
        raise ValueError(f"{name}: missing columns {missing}, unexpected columns {extra}")


def batch_date(source_file: str | Column = C.SOURCE_FILE) -> Column:
    """The extract week carried in the file name."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.to_date(F.regexp_extract(c, FILE_DATE_PATTERN, 1), "yyyyMMdd")


def read_extract(spark: SparkSession, source_dir: str, name: str, source_format: str = "parquet") -> DataFrame:
    """Source rows of one dataset in declared column order, with their batch date.

    Business fields stay untouched text. Copies (same file and row) are still
    present; validation collapses them in the same exchange that finds
    repeated business keys.
    """
    df = read_table(spark, source_dir, name, source_format)
    check_columns(df, name)
    ds = C.dataset(name)
    return df.select(*ds.field_names, *C.LINEAGE).withColumn(BATCH_DATE, batch_date())


def delivery_order() -> list[Column]:
    """Columns that order records as delivered: extract week, file, then row."""
    return [F.col(BATCH_DATE), F.col(C.SOURCE_FILE), F.col(C.SOURCE_ROW)]


def business_identifier(name: str) -> Column:
    """Business key values joined by `|`, missing parts as empty text."""
    ds = C.dataset(name)
    return F.concat_ws("|", *[F.coalesce(F.col(k), F.lit("")) for k in ds.key])


def record_json(name: str) -> Column:
    """The record's business fields as compact JSON with sorted keys, missing as ''."""
    ds = C.dataset(name)
    fields = sorted(ds.field_names)
    return F.to_json(F.struct(*[F.coalesce(F.col(f), F.lit("")).alias(f) for f in fields]))


def record_hash(name: str) -> Column:
    """SHA-256 hex of the record JSON: equal content gives equal hashes wherever it arrives."""
    return F.sha2(record_json(name), 256)


def read_csv_extracts(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Weekly CSV extract files of one dataset as text rows with their lineage.

    Files are `<name>_<yyyymmdd>_<part>.csv`, UTF-8 with a header. Every value is
    read as text; an empty field is the empty string. Records are numbered from 2
    (the line after the header) in file order; a file is read whole (multi-line
    records may span lines), so numbering by position within the file is exact
    and parallelism comes from the number of files. A record with more fields
    than the header aborts the load; a short one is padded with empty strings.
    """
    ds = C.dataset(name)
    fields = list(ds.field_names)
    schema = ", ".join(f"`{f}` string" for f in fields) + ", _corrupt string"
    df = (
        spark.read.option("header", True).option("multiLine", True).option("escape", '"')
        .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt")
        .option("enforceSchema", False).schema(schema)
        .csv(os.path.join(folder, f"{name}_*.csv"))
        .select("*", F.col("_metadata.file_name").alias(C.SOURCE_FILE),
                F.monotonically_increasing_id().alias("_pos"))
    )
    # An end mark after a malformed record's last value shows where it ends, even if that value is empty.
    extra = ", ".join(f"c{i} string" for i in range(len(fields) + 1))
    parsed = F.from_csv(F.concat("_corrupt", F.lit(",\x01")), extra, {"escape": '"'})
    ended = F.array_contains(F.array(*[F.coalesce(parsed[f"c{i}"], F.lit("")) for i in range(len(fields) + 1)]), "\x01")
    too_long = F.col("_corrupt").isNotNull() & ~ended
    df = df.withColumn("_too_long", too_long)
    numbered = df.withColumn(
        C.SOURCE_ROW,
        (F.row_number().over(Window.partitionBy(C.SOURCE_FILE).orderBy("_pos")) + 1).cast("bigint"),
    )
    return numbered.select(
        *[F.coalesce(F.col(f), F.lit("")).alias(f) for f in fields], C.SOURCE_FILE, C.SOURCE_ROW, "_too_long",
    )


def check_row_widths(df: DataFrame, name: str) -> DataFrame:
    """Abort on records wider than the header; drop the marker column otherwise."""
    # Spark reads raw CSV only for queries that use a data column besides the malformed-record column.
    first = C.dataset(name).field_names[0]
    bad = df.where(F.col("_too_long")).select(C.SOURCE_FILE, C.SOURCE_ROW, first).limit(1).collect()
    if bad:
        raise ValueError(f"{name}: record {bad[0][1]} of {bad[0][0]} has more fields than the header")
    return df.drop("_too_long")

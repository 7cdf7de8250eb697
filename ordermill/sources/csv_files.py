"""Read and write portable CSV: UTF-8, a header, RFC 4180 quoting, ``True``/``False`` booleans."""

from __future__ import annotations

import csv
import io

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from ordermill.functions.parsing import split_csv_record, csv_value
from ordermill.scratch import materialize, scratch_path
from ordermill.sources import files

# Spark's defaults escape quotes with a backslash and trim spaces.
_RFC_4180 = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def write_csv_parts(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a folder of part files, written in parallel, each with a header.

    Fails if the folder holds anything but a previous export, so a mistyped path cannot lose data.
    """
    spark = df.sparkSession
    entries = files.list_names(spark, path) if files.is_folder(spark, path) else []
    if not all(entry.lstrip(".").startswith(("part-", "_")) for entry in entries):
        raise FileExistsError(
            f"{path} is a folder with other content than a CSV export"
        )
    with files.replacing(spark, path) as staging_path:
        _format_for_csv(df).write.options(**_RFC_4180).csv(staging_path, header=True)


def read_csv_parts(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a folder of part files, one task per file. Records not matching ``schema`` raise."""
    # With the default nullValue, Spark would also read a quoted empty string as null.
    options = _RFC_4180 | {"multiLine": "true", "mode": "FAILFAST", "nullValue": "\0"}
    return spark.read.schema(schema).options(**options).csv(path, header=True)


def write_csv_file(df: DataFrame, path: str, order_by: str) -> None:
    """Overwrite ``path`` with a single CSV file, sorted by ``order_by``."""
    spark = df.sparkSession
    parts = scratch_path(spark, "csv")
    _format_for_csv(df.orderBy(order_by)).write.options(**_RFC_4180).csv(
        parts, compression="none"
    )
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    files.concatenate(spark, parts, path, head=header.getvalue())


def read_csv_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a single CSV file, adding a 1-based ``record_no`` that excludes the header.

    Spark's CSV reader processes a file with multiline fields in a single task. This function reads
    its splits in parallel. Records that do not match ``schema`` raise an error.
    """
    lines = _read_numbered_lines(spark, path).filter(F.col("record_no") > 0)
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "position", "value")))
    multiline_records = (
        lines.filter(~F.col("is_whole"))
        .groupBy("record_no")
        .agg(F.array_join(sorted_lines["value"], "\n").alias("value"))
    )
    records = (
        lines.filter("is_whole")
        .select("record_no", "value")
        .unionByName(multiline_records)
    )

    record = F.rtrim("value", F.lit("\r"))
    error_message = F.concat(
        F.lit(f"{path} has a malformed record: number "), F.col("record_no")
    )
    fields = F.coalesce(
        split_csv_record(record, len(schema)), F.raise_error(error_message)
    )
    return records.select("record_no", fields.alias("fields")).select(
        "record_no",
        *(
            csv_value(F.col("fields")[index]).cast(field.dataType).alias(field.name)
            for index, field in enumerate(schema)
        ),
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with ``record_no`` (0 for the header) and ``is_whole`` (a single-line record).

    A line starts a record if an even number of quotes precedes it. The quote parity at the start
    of a split is not known up front, so record starts are counted for both parities. A running
    total over the splits (one row each) then determines which count applies.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "value",
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.regexp_count("value", F.lit('"')).alias("quotes"),
    )
    split_window = (
        Window.partitionBy("split").orderBy("position").rowsBetween(*_CUMULATIVE_FRAME)
    )
    parity = F.col("parity")
    lines = lines.withColumn(
        "parity", (F.sum("quotes").over(split_window) - F.col("quotes")) % 2
    )
    starts = {
        f"starts_if_{n}": F.count_if(parity == n).over(split_window) for n in (0, 1)
    }
    lines = materialize(lines.withColumns(starts), "csv-lines")

    file_window = Window.orderBy("split").rowsBetween(*_CUMULATIVE_FRAME)
    start_parity = F.col("start_parity")
    start_count = F.array(*starts)[start_parity]
    split_offsets = (
        lines.groupBy("split")
        .agg(
            F.sum("quotes").alias("quotes"),
            *(F.max(name).alias(name) for name in starts),
        )
        .withColumn(
            "start_parity", (F.sum("quotes").over(file_window) - F.col("quotes")) % 2
        )
        .withColumn(
            "earlier_records", F.sum(start_count).over(file_window) - start_count
        )
        .select("split", "start_parity", "earlier_records")
    )
    return lines.join(F.broadcast(split_offsets), "split").withColumns(
        {
            "record_no": F.col("earlier_records") + start_count - 1,
            "is_whole": (parity == start_parity) & (F.col("quotes") % 2 == 0),
        }
    )


def _format_for_csv(df: DataFrame) -> DataFrame:
    return df.select([_format_field(field).alias(field.name) for field in df.schema])


def _format_field(field: StructField) -> Column:
    value = F.col(field.name)
    if field.dataType == BooleanType():
        return F.when(value, "True").when(~value, "False")
    if field.dataType == DoubleType():
        # Spark would write values of ten million or more in scientific notation.
        decimal_string = value.cast("decimal(38,12)").cast("string")
        fixed_point = F.regexp_replace(decimal_string, r"(\.\d+?)0+$", "$1")
        return F.when(F.abs(value).between(1e7, 1e16), fixed_point).otherwise(
            value.cast("string")
        )
    return value

"""Read and write JSON documents whose trailing array is too large for one machine's memory.

Each file is a standard JSON object with one array element per line, so Spark can read and write
the elements in parallel.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.scratch import scratch_path
from ordermill.sources import files

_FAILFAST_OPTIONS = {"mode": "FAILFAST"}

# Only array elements open an object at the start of an indented line.
_ELEMENT_LINE = r"^,? +(\{.*)$"


def to_json_rows(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON string in a single ``json`` column."""
    return df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("json")
    )


def write_json(
    spark: SparkSession,
    path: str,
    document: Mapping[str, Any],
    elements: DataFrame | None = None,
) -> None:
    """Overwrite ``path`` with ``document``, filling its trailing empty array from ``elements``."""
    text = json.dumps(document, indent=2) + "\n"
    if elements is None:
        files.write_text(spark, path, text)
        return
    prefix, placeholder, suffix = text.rpartition("[]")
    if not placeholder:
        raise ValueError("the document has no empty list to take the elements")
    parts_dir = scratch_path(spark, "json")
    lines = to_json_rows(elements).select(F.concat(F.lit(",     "), "json"))
    lines.write.text(parts_dir, compression="none")
    files.concatenate(
        spark, parts_dir, path, f"{prefix}[\n ", f"    ]{suffix}", skip_bytes=len(",")
    )


def read_json(
    spark: SparkSession,
    path: str,
    document_schema: str,
    element_schema: StructType | str,
) -> tuple[DataFrame, DataFrame]:
    """Read ``write_json`` output as a single-row document DataFrame and an elements DataFrame."""
    lines = spark.read.text(path)
    is_element = F.col("value").rlike(_ELEMENT_LINE)
    envelope = lines.select(
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        "value",
    ).filter(~is_element)
    text = F.array_join(F.sort_array(F.collect_list(F.struct("*")))["value"], "\n")
    document = envelope.agg(
        F.from_json(text, document_schema, _FAILFAST_OPTIONS).alias("document")
    )
    element = F.from_json(
        F.regexp_extract("value", _ELEMENT_LINE, 1), element_schema, _FAILFAST_OPTIONS
    )
    elements = lines.filter(is_element).select(element.alias("element"))
    return document.select("document.*"), elements.select("element.*")

"""Load customer signups from CSV lines that have no ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.parsing import split_csv_record, csv_value
from ordermill.loading.bulk import quarantine_table_name
from ordermill.operators.constraints import row_error_reason, cast_fields
from ordermill.operators.frames import prepare_for_skew_join
from ordermill.operators.ordering import with_row_number
from ordermill.schemas import CUSTOMERS, SIGNUP_LINES
from ordermill.scratch import materialize
from ordermill.session import run_concurrently
from ordermill.sources.store import Store

# Each line contains the customer columns in schema order, excluding the id.
_FIELDS = CUSTOMERS.fields[1:]


def validate_signups(lines: DataFrame) -> DataFrame:
    """Parse each line into string fields and add a rejection ``reason``, which is null if valid.

    A line with the wrong number of fields is ``malformed``. A header row fails date validation.
    Among valid lines that share an email, all but the earliest are marked ``duplicate``.
    """
    fields = F.col("fields")
    parsed = lines.withColumn(
        "fields", split_csv_record(F.col("line"), len(_FIELDS))
    ).withColumns(
        {
            field.name: F.nullif(csv_value(fields[i]), F.lit(""))
            for i, field in enumerate(_FIELDS)
        }
    )
    parsed = parsed.withColumn(
        "reason",
        F.when(fields.isNull(), "malformed").otherwise(row_error_reason(_FIELDS)),
    )
    parsed = materialize(parsed.drop("fields"), "signups")
    duplicate_emails = (
        parsed.filter(F.col("reason").isNull())
        .groupBy("email")
        .agg(F.min("line_id").alias("first_line"), F.count("*").alias("lines"))
        .filter(F.col("lines") > 1)
    )
    reason = F.coalesce(
        "reason", F.when(F.col("line_id") > F.col("first_line"), "duplicate")
    )
    validated = parsed.join(
        prepare_for_skew_join(duplicate_emails), "email", "left"
    ).withColumn("reason", reason)
    return validated.select(parsed.columns)


def load_signups(lines: DataFrame, store: Store) -> None:
    """Overwrite the customer table with valid lines, numbered from 1, and quarantine the rest."""
    validated = validate_signups(lines)
    accepted = validated.filter(F.col("reason").isNull()).select(
        *cast_fields(_FIELDS), "line_id"
    )
    rejected = validated.filter(F.col("reason").isNotNull()).select(
        *SIGNUP_LINES.columns, "reason"
    )

    def write_customers() -> None:
        numbered = with_row_number(accepted, CUSTOMERS.key, ["line_id"])
        store.replace(CUSTOMERS.name, numbered.select(*CUSTOMERS.columns, "line_id"))

    def write_quarantine() -> None:
        store.replace(quarantine_table_name(SIGNUP_LINES), rejected)

    run_concurrently(store.spark, [write_customers, write_quarantine])

"""Dump and restore the shop as PostgreSQL scripts, without needing a database connection.

Scripts are written and split into statements in parallel, one task per file. Dumps therefore use
small files, and each external script must fit in a single task's memory. Statements are then
repartitioned, so parsing runs in parallel regardless of the number of files.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.parsing import needs_parsing, parse
from ordermill.operators.ordering import with_row_number
from ordermill.schemas import DATE, ID, PRICE, QUANTITY, SHOP_TABLES, TEXT, Field, Table
from ordermill.scratch import materialize_and_measure, release
from ordermill.session import run_concurrently, shuffle_partitions
from ordermill.sources import files
from ordermill.sources.shop import Shop
from ordermill.sources.store import SchemaError, Store

DUMP = "sql_dump"

_ROWS_PER_STATEMENT = 500
_STATEMENTS_PER_FILE = 200
_TYPE_NAMES = {ID: "BIGINT", QUANTITY: "INTEGER", DATE: "DATE", PRICE: "NUMERIC(10, 2)"}

# Regexes for parsing scripts. Possessive quantifiers keep matching linear on long text.
_QUOTED = r"""'[^']*+'?+|"[^"]*+"?+"""
_COMMENT = rf"""\A\x{{FEFF}}|((?:[^'"-]++|{_QUOTED})++)|--[^\r\n]*+"""
_STATEMENT = rf"""\s*+((?:[^'";]++|{_QUOTED})++;?)"""
_VALUE = r"(?:'[^']*+')++|[+-]?[0-9]++(?:\.[0-9]++)?|(?i:NULL)"
# Placeholder for the number of values in a row after the first, substituted per statement.
_VALUE_COUNT_PLACEHOLDER = "<more>"
_ROW = (
    rf"\(\s*+(?:{_VALUE})(?:\s*+,\s*+(?:{_VALUE})){{{_VALUE_COUNT_PLACEHOLDER}}}+\s*+\)"
)
_INSERT_HEADER = (
    r'(?i)\AINSERT\s++INTO\s++(?:"?\w++"?\.)?"?(\w++)"?\s*+\(([\w\s",]++)\)\s*+VALUES'
)
_INSERT_STATEMENT = rf"{_INSERT_HEADER}\s*+{_ROW}(?:\s*+,\s*+{_ROW})*+\s*+;\z"
_NON_INSERT_STATEMENT = (
    r"(?is)\A(ALTER|BEGIN|COMMENT|COMMIT|CREATE|DROP|SELECT|SET|TRUNCATE)\b.*;\z"
)


def row_literal(table: Table) -> Column:
    """Format a row of ``table`` as a SQL ``VALUES`` tuple."""

    def literal(field: Field) -> Column:
        text = F.col(field.name).cast("string")
        if field.type in (TEXT, DATE):
            text = F.concat(
                F.lit("'"), F.replace(text, F.lit("'"), F.lit("''")), F.lit("'")
            )
        return F.coalesce(text, F.lit("NULL"))

    return F.concat(
        F.lit("("), F.concat_ws(", ", *map(literal, table.fields)), F.lit(")")
    )


def generate_schema_ddl() -> str:
    """Return the DDL that creates the four tables with their declared types and constraints."""
    return "\n".join(
        f"CREATE TABLE {table.name} (\n    "
        + ",\n    ".join(_column_definition(table, field) for field in table.fields)
        + "\n);\n"
        for table in SHOP_TABLES
    )


def dump(shop: Shop, folder: str) -> None:
    """Overwrite ``folder`` with scripts that rebuild the shop when run in file name order."""
    spark = shop.orders.sparkSession
    with files.replacing(spark, folder) as staging_dir:
        files.write_text(spark, f"{staging_dir}/0_schema.sql", generate_schema_ddl())
        write_tasks = [
            partial(
                _write_inserts,
                shop.tables[table.name],
                table,
                f"{staging_dir}/{i}_{table.name}",
            )
            for i, table in enumerate(SHOP_TABLES, start=1)
        ]
        run_concurrently(spark, write_tasks)


def restore(folder: str, store: Store) -> None:
    """Overwrite the four tables in ``store`` with the rows inserted by the scripts in ``folder``.

    Values are mapped by each statement's column list, and omitted columns are null. Rows without an
    id column are numbered from 1 in script order. Constraints are not enforced, but a malformed
    statement raises an error naming its file before any table is overwritten.
    """
    if not any(name.endswith(".sql") for name in files.list_names(store.spark, folder)):
        raise SchemaError(f"{folder} holds no SQL script")
    rows = _read_inserted_rows(store.spark, folder)
    missing_id_metrics = {
        table.name: F.count_if(f"{table.name}.lacks_id") for table in SHOP_TABLES
    }
    parsed, missing_id_counts = materialize_and_measure(
        rows, "rows", **missing_id_metrics
    )

    def write_table(table: Table) -> None:
        table_rows = parsed.filter(F.isnotnull(table.name)).select(
            "place", f"{table.name}.*"
        )
        rows_with_ids = table_rows.filter(~F.col("lacks_id"))
        if missing_id_counts[table.name]:
            numbered = with_row_number(
                table_rows.filter("lacks_id").drop(table.key), table.key, ["place"]
            )
            rows_with_ids = rows_with_ids.unionByName(numbered)
        store.replace(table.name, rows_with_ids.select(table.columns))

    run_concurrently(
        store.spark, [partial(write_table, table) for table in SHOP_TABLES]
    )
    release(parsed)


def _column_definition(table: Table, field: Field) -> str:
    is_key = field.name == table.key
    allowed = ", ".join(f"'{value}'" for value in field.allowed)
    clauses = [
        field.name,
        (
            f"VARCHAR({field.max_length})"
            if field.type == TEXT
            else _TYPE_NAMES[field.type]
        ),
        "PRIMARY KEY" if is_key else field.required and "NOT NULL",
        field.unique and not is_key and "UNIQUE",
        field.positive and f"CHECK ({field.name} > 0)",
        allowed and f"CHECK ({field.name} IN ({allowed}))",
        field.parent and f"REFERENCES {field.parent.name} ({field.parent.key})",
    ]
    return " ".join(filter(None, clauses))


def _write_inserts(rows: DataFrame, table: Table, stem: str) -> None:
    spark = rows.sparkSession
    num_statements = max(1, math.ceil(rows.count() / _ROWS_PER_STATEMENT))
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(table.key, row_literal(table).alias("literal")))
    )
    header = F.lit(f"INSERT INTO {table.name} ({', '.join(table.columns)}) VALUES\n")
    statement = F.concat(
        header, F.array_join(sorted_rows["literal"], ",\n"), F.lit(";")
    )
    grouped = rows.groupBy(F.pmod(F.xxhash64(*table.columns), F.lit(num_statements)))
    writer = grouped.agg(statement.alias("statement")).select("statement").write
    writer.option("maxRecordsPerFile", _STATEMENTS_PER_FILE).text(
        stem, compression="none"
    )
    part_files = [
        name for name in files.list_names(spark, stem) if name.startswith("part-")
    ]
    for index, part_file in enumerate(part_files):
        files.move(spark, f"{stem}/{part_file}", f"{stem}_{index:07d}.sql")
    files.remove_managed_folder(spark, stem)


def _read_inserted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each inserted row's position (``place``) and a typed struct named after its table."""

    def build_row(row_start: Column) -> Column:
        return F.struct(
            *(_parse_row(table, row_start).alias(table.name) for table in SHOP_TABLES)
        )

    # Explode inline: with an intermediate column, Spark would parse again to check it is non-empty.
    rows = F.transform(
        F.sequence(F.lit(0), F.size("texts") - 1, F.size("columns")), build_row
    )
    exploded = _parse_inserts(spark, folder).select(
        "file", "number", F.posexplode(rows)
    )
    return exploded.select(F.struct("file", "number", "pos").alias("place"), "col.*")


def _parse_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each INSERT into ``table``, ``columns``, column ``offsets`` and values (``texts``)."""
    scripts = spark.read.text(folder, wholetext=True, pathGlobFilter="*.sql")
    statement_array = F.regexp_extract_all(
        F.regexp_replace("value", _COMMENT, "$1"), F.lit(_STATEMENT)
    )
    statements = scripts.select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file"
        ),
        F.posexplode(statement_array).alias("number", "statement"),
    ).repartition(shuffle_partitions(spark), "file", "number")

    def extract_header_group(group: int) -> Column:
        return F.lower(F.regexp_extract("statement", _INSERT_HEADER, group))

    def get_offset(name: str) -> Column:
        return (
            (F.nullifzero(F.array_position("columns", name)) - 1)
            .cast("int")
            .alias(name)
        )

    column_names = sorted({name for table in SHOP_TABLES for name in table.columns})
    inserts = statements.filter(
        ~F.col("statement").rlike(_NON_INSERT_STATEMENT)
    ).withColumns(
        {
            "table": extract_header_group(1),
            "columns": F.regexp_extract_all(extract_header_group(2), F.lit(r"(\w+)")),
        }
    )
    return inserts.withColumns(
        {
            "offsets": F.struct(*map(get_offset, column_names)),
            "texts": F.transform(_extract_literals(), _unquote_literal),
        }
    ).drop("statement")


def _extract_literals() -> Column:
    """Extract a statement's literals after validating that every row has one value per column."""
    statement = F.col("statement")
    num_columns = F.size("columns")
    schema_columns = F.coalesce(
        *(F.when(_targets_table(table), F.lit(table.columns)) for table in SHOP_TABLES)
    )
    num_matched = F.size(F.array_intersect("columns", schema_columns))
    exact_pattern = F.replace(
        F.lit(_INSERT_STATEMENT),
        F.lit(_VALUE_COUNT_PLACEHOLDER),
        (num_columns - 1).cast("string"),
    )
    is_valid = F.when(
        (num_matched == num_columns) & (num_columns > 0),
        F.regexp_instr(statement, exact_pattern) > 0,
    )
    is_well_formed = schema_columns.isNotNull() & statement.rlike(
        _INSERT_STATEMENT.replace(_VALUE_COUNT_PLACEHOLDER, "0,")
    )
    values = F.regexp_extract_all(
        F.regexp_replace(statement, _INSERT_HEADER, ""), F.lit(_VALUE), 0
    )
    return (
        F.when(is_valid, values)
        .when(
            is_well_formed,
            _raise_malformed("its columns do not fit the table or the values"),
        )
        .otherwise(_raise_malformed("it is no whole INSERT into a table of the shop"))
    )


def _unquote_literal(literal: Column) -> Column:
    unquoted = F.replace(
        F.substr(literal, F.lit(2), F.length(literal) - 2), F.lit("''"), F.lit("'")
    )
    return F.when(literal.startswith("'"), unquoted).when(
        F.upper(literal) != "NULL", literal
    )


def _parse_row(table: Table, row_start: Column) -> Column:
    """Parse the row at ``row_start`` in ``texts``, adding ``lacks_id``; null for other tables."""
    values = (_parse_value(field, row_start) for field in table.fields)
    lacks_id = F.col("offsets")[table.key].isNull().alias("lacks_id")
    return F.when(_targets_table(table), F.struct(*values, lacks_id))


def _parse_value(field: Field, row_start: Column) -> Column:
    text = F.get("texts", row_start + F.col("offsets")[field.name])
    value = (
        parse(text, field.type)
        if needs_parsing(field.type)
        else text.try_cast(field.type)
    )
    validated = F.coalesce(
        value, _raise_malformed(f"a value does not fit {field.name}")
    )
    return F.when(text.isNotNull(), validated).alias(field.name)


def _raise_malformed(reason: str) -> Column:
    message = F.format_string(
        f"%s: statement %d: {reason}", "file", F.col("number") + 1
    )
    return F.raise_error(message)


def _targets_table(table: Table) -> Column:
    return F.col("table").isin([name for name in (table.name, table.alias) if name])

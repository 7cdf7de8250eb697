"""Tests for SQL dump and restore. All scripts, personal data and malformed input are synthetic."""

from datetime import date
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from ordermill.loading.sql_scripts import _read_inserted_rows, dump, restore
from ordermill.sources.shop import read_shop
from tests.comparison import collect_sorted_rows
from tests.shops import SMALL_SHOP

HANDWRITTEN_SQL = """\N{BYTE ORDER MARK}-- It's a comment; with a quote
BEGIN;
CREATE TABLE products (note TEXT DEFAULT 'a;b');
insert into public."products" (unit_price, "Product_Name")
values (1.5, 'it''s -- no comment; (really), '), -- but this is
       ( '2' , 'NULL' )
;
INSERT INTO orders(order_id,order_date,status)VALUES(7,'2024-02-29',null);;
COMMIT; -- the end"""


def test_dump_scripts_load_into_database_in_filename_order(
    spark, corner_shop, tmp_path
):
    for _ in range(2):
        dump(read_shop(spark, corner_shop), str(tmp_path / "dump"))
    with duckdb.connect() as connection:
        for script in sorted((tmp_path / "dump").glob("*.sql")):
            connection.execute(script.read_text())
        for table, rows in SMALL_SHOP.items():
            assert collect_sorted_rows(connection.table(table.name).fetchall()) == rows
        with pytest.raises(duckdb.ConstraintException):
            connection.execute("INSERT INTO order_items VALUES (11, 999, 10, 1)")


def test_restore_maps_columns_by_name_and_assigns_sequential_ids(store, tmp_path):
    (tmp_path / "b.sql").write_text("INSERT INTO products (category) VALUES ('');")
    (tmp_path / "a.sql").write_text(HANDWRITTEN_SQL)
    restore(str(tmp_path), store)
    assert collect_sorted_rows(store.read("products")) == [
        (1, "it's -- no comment; (really), ", None, Decimal("1.50")),
        (2, "NULL", None, Decimal("2.00")),
        (3, None, "", None),
    ]
    assert collect_sorted_rows(store.read("shop_orders")) == [
        (7, None, date(2024, 2, 29), None)
    ]
    assert store.read("customers").isEmpty()


def test_single_script_is_parsed_in_parallel_and_preserves_order(store, tmp_path):
    inserts = (
        f"INSERT INTO products (category) VALUES ('{n}');" for n in range(1, 101)
    )
    (tmp_path / "all.sql").write_text("\n".join(inserts))
    partition_ids_df = _read_inserted_rows(store.spark, str(tmp_path)).select(
        F.spark_partition_id()
    )
    assert partition_ids_df.distinct().count() > 1
    restore(str(tmp_path), store)
    assert set(collect_sorted_rows(store.read("products"))) == {
        (n, None, str(n), None) for n in range(1, 101)
    }


def test_inserts_are_parsed_only_after_shuffle(spark, tmp_path, capsys):
    (tmp_path / "a.sql").write_text(HANDWRITTEN_SQL)
    _read_inserted_rows(spark, str(tmp_path)).explain()
    parse_stage, _, read_stage = capsys.readouterr().out.partition("Exchange")
    assert "VALUES" in parse_stage and "VALUES" not in read_stage


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT INTO products (category) VALUES ('open);",
        "INSERT INTO products (category) VALUES ('cut off')",
        "INSERT INTO products (category) VALUES ('one', 'too many');",
        "INSERT INTO products (category, product_name) VALUES ('a'), ('b', 'c', 'd');",
        "INSERT INTO products ( ) VALUES ('no column');",
        "INSERT INTO products (colour) VALUES ('red');",
        "INSERT INTO products (unit_price) VALUES ('cheap');",
        "INSERT INTO prodcts (category) VALUES ('Books');",
        "ISNERT INTO products (category) VALUES ('Books');",
    ],
)
def test_malformed_statement_raises_with_filename_and_replaces_no_tables(
    store, tmp_path, statement
):
    (tmp_path / "bad one.sql").write_text(f"BEGIN; {statement}")
    with pytest.raises(Exception, match="bad one.sql: statement 2"):
        restore(str(tmp_path), store)
    assert not store.exists("customers")

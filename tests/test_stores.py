import re
import uuid
from contextlib import nullcontext
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from ordermill.plans.ledger import RunLedger
from ordermill.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS
from ordermill.sources.database import DatabaseStore
from ordermill.sources.folder import FolderStore
from ordermill.sources.locations import open_store
from ordermill.sources.store import SchemaError
from tests.comparison import collect_sorted_rows
from tests.shops import EDGE_CASE_NAMES, create_dataframe


@pytest.fixture
def database_url():
    """Return the JDBC URL of an embedded Derby database, which needs no server."""
    return f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"


@pytest.fixture(params=["folder", "catalog", "database"])
def reopen(request, spark, tmp_path, database_url):
    """Return a function that reopens the same store on each call, simulating separate runs."""
    namespace = f"test{uuid.uuid4().hex}"
    spark.sql(f"CREATE NAMESPACE {namespace}")
    locations = {
        "folder": str(tmp_path),
        "catalog": f"catalog:{namespace}",
        "database": database_url,
    }
    return lambda: open_store(spark, locations[request.param])


def test_replace_overwrites_schema_and_preserves_exact_values(spark, reopen):
    schema = (
        "name string, price decimal(10,2), day date, moment timestamp_ntz, flag boolean"
    )
    values = (
        Decimal("0.10"),
        date(1970, 1, 1),
        datetime(2024, 3, 10, 2, 30, 0, 1),
        True,
    )
    rows = [(name, *values) for name in EDGE_CASE_NAMES] + [(None,) * 5]
    reopen().replace("things", create_dataframe(spark, [(1,)], "old int"))
    reopen().replace("things", create_dataframe(spark, rows, schema))
    assert collect_sorted_rows(reopen().read("things")) == collect_sorted_rows(rows)


def test_append_matches_columns_by_name(spark, reopen):
    reopen().replace("things", spark.range(1).selectExpr("id", "'a' AS x", "1 AS y"))
    reopen().append("things", create_dataframe(spark, [("b", 5)], "x string, id long"))
    assert collect_sorted_rows(reopen().read("things")) == [(0, "a", 1), (5, "b", None)]
    with pytest.raises(SchemaError, match="no column z"):
        reopen().append("things", create_dataframe(spark, [(6, 1)], "id long, z int"))


def test_append_overwrites_only_rows_with_same_load_id(spark, reopen):
    reopen().replace("things", spark.range(1))
    for load_id, ids in [("one", [1, 2]), ("two", [3]), (None, [4]), ("one", [5])]:
        reopen().append(
            "things", create_dataframe(spark, [(n,) for n in ids], "id long"), load_id
        )
    assert collect_sorted_rows(reopen().read("things")) == [(0,), (3,), (4,), (5,)]


def create_failing_dataframe(spark):
    return spark.range(1).select(
        F.raise_error(F.lit("made to fail")).cast("long").alias("id")
    )


def test_failed_load_retry_preserves_existing_rows(spark, store):
    store.append("things", spark.range(2), "one")
    with pytest.raises(Exception, match="made to fail"):
        store.append("things", create_failing_dataframe(spark), "one")
    assert collect_sorted_rows(FolderStore(spark, store.folder).read("things")) == [
        (0,),
        (1,),
    ]


def test_catalog_replace_swaps_only_on_success_and_keeps_backup(spark):
    namespace = f"test{uuid.uuid4().hex}"
    spark.sql(f"CREATE NAMESPACE {namespace}")
    catalog = open_store(spark, f"catalog:{namespace}")
    catalog.replace("things", spark.range(2))
    with pytest.raises(Exception, match="made to fail"):
        catalog.replace("things", create_failing_dataframe(spark))
    assert collect_sorted_rows(catalog.read("things")) == [(0,), (1,)]

    catalog.replace("things", catalog.read("things").selectExpr("id + 5 AS id"))
    tables = spark.catalog.listTables(namespace, "things*")
    current_table, backup_table = sorted(table.name for table in tables)
    assert collect_sorted_rows(catalog.read(current_table)) == [(5,), (6,)]
    assert collect_sorted_rows(catalog.read(backup_table)) == [(0,), (1,)]


def test_read_raises_on_missing_table_or_unsafe_name(reopen):
    with pytest.raises(SchemaError, match="no table things"):
        reopen().read("things")
    with pytest.raises(ValueError, match="not a valid table name"):
        reopen().read("../things")


def test_read_declared_resolves_table_and_column_aliases(spark, store):
    store.replace(
        "orders", create_dataframe(spark, [(1, "x")], "ORDER_ID int, unrelated string")
    )
    store.replace(
        "customers",
        create_dataframe(spark, [("new", "old")], "name string, customer_name string"),
    )
    orders_df, customers_df = store.read_declared(ORDERS, CUSTOMERS)
    assert orders_df.dtypes == [("order_id", "bigint")]
    assert customers_df.first().asDict() == {"customer_name": "new"}


def test_query_supports_ctes_and_leaves_no_temp_views(spark, corner_shop):
    sql = """WITH late AS (SELECT * FROM orders WHERE order_id > 104)
             SELECT order_id, '{}' FROM late -- end"""
    assert collect_sorted_rows(open_store(spark, corner_shop).query(sql)) == [
        (105, "{}"),
        (106, "{}"),
    ]
    assert not spark.catalog.tableExists("orders")


def test_table_does_not_exist_after_interrupted_first_write(spark, store, tmp_path):
    (tmp_path / "things.parquet" / "load_id=one" / "_temporary").mkdir(parents=True)
    assert not store.exists("things")
    store.append("things", spark.range(2), "one")
    assert FolderStore(spark, store.folder).read("things").count() == 2


def test_jdbc_partitions_stay_balanced_with_outlier_ids(spark, database_url):
    ids = [(n,) for n in (None, -(2**62), *range(400), 2**62)]
    database = DatabaseStore(spark, database_url, rows_per_task=60)
    database.replace("things", create_dataframe(spark, ids, "id long"))
    df = database.read("things", key="id")
    assert collect_sorted_rows(df) == collect_sorted_rows(ids)
    assert (
        df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 60
    )


def test_jdbc_read_is_planned_in_two_queries_and_respects_connection_limit(
    spark, database_url, monkeypatch
):
    database = DatabaseStore(
        spark, database_url, {"numPartitions": "5"}, rows_per_task=10
    )
    database.replace("things", spark.range(2**62, 2**62 + 1000))
    monkeypatch.setattr(database, "_numbers", Mock(wraps=database._numbers))
    partition_sizes_df = (
        database.read("things", key="id").groupBy(F.spark_partition_id()).count()
    )
    assert [
        count for _, count in collect_sorted_rows(partition_sizes_df)
    ] == pytest.approx([200] * 5, abs=3)
    assert database._numbers.call_count == 2


def test_query_without_primary_key_is_partitioned_on_another_integer_column(
    spark, database_url
):
    database = DatabaseStore(spark, database_url, rows_per_task=50)
    database.replace(
        "items", spark.range(200).selectExpr("id AS item_id", "id DIV 2 AS order_id")
    )
    items_df = database.query_declared('SELECT "order_id" FROM items', ORDER_ITEMS)
    partition_sizes_df = items_df.groupBy(F.spark_partition_id()).count()
    assert [count for _, count in collect_sorted_rows(partition_sizes_df)] == [50] * 4
    assert database.known_sizes[items_df] == 200


@pytest.fixture
def postgres(spark, monkeypatch):
    """Return a mocked PostgreSQL store with a ``things`` table, and a log of the SQL it runs."""
    database = open_store(spark, "postgresql://db.example.test/shop")
    executed_sql = []
    connection = Mock()
    metadata = connection.getMetaData()
    metadata.storesUpperCaseIdentifiers.return_value = False
    metadata.getIdentifierQuoteString.return_value = '"'
    metadata.getTables.side_effect = lambda catalog, schema, table, table_types: Mock(
        next=Mock(side_effect=[table == "things", False]), getString=lambda _: table
    )
    connection.createStatement().executeUpdate = lambda sql: executed_sql.append(
        re.sub(r"stage_\w+", "stage", sql)
    )
    connection.commit = lambda: executed_sql.append("COMMIT")
    monkeypatch.setattr(database, "_connection", lambda: nullcontext(connection))
    monkeypatch.setattr(database, "_write", lambda *_: None)
    monkeypatch.setattr(database, "_numbers", lambda sql: [(2,)])
    monkeypatch.setattr(database, "_scan", lambda *_: spark.range(0))
    return database, executed_sql


def test_postgresql_replace_swaps_table_in_one_transaction(spark, postgres):
    database, executed_sql = postgres
    database.replace("marts.Things", spark.range(2))
    assert executed_sql == [
        "DROP TABLE marts.Things",
        "ALTER TABLE marts.stage RENAME TO Things",
        "COMMIT",
    ]
    assert database.options["pushDownPredicate"] == "true"


def test_postgresql_append_deletes_and_reinserts_load_in_one_transaction(
    spark, postgres
):
    database, executed_sql = postgres
    database.append("things", spark.range(2), "one")
    assert 'ALTER TABLE things ADD "load_id" VARCHAR(100)' in executed_sql
    assert executed_sql[-3:] == [
        """DELETE FROM things WHERE "load_id" = 'one'""",
        'INSERT INTO things ("id", "load_id") SELECT "id", "load_id" FROM stage',
        "COMMIT",
    ]


def test_task_retry_does_not_leave_duplicate_rows(spark, database_url, monkeypatch):
    database = DatabaseStore(spark, database_url)
    original_write = database._write
    pending_retries = [1]

    def duplicate_first_append(name, df, mode):
        original_write(name, df, mode)
        if mode == "append" and pending_retries and pending_retries.pop():
            original_write(name, df, mode)

    monkeypatch.setattr(database, "_write", duplicate_first_append)
    database.replace("things", spark.range(3))
    assert collect_sorted_rows(database.read("things")) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("failing", ["_fill", "_execute"])
@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_database_write_is_rolled_back(
    spark, database_url, monkeypatch, write, failing
):
    database = DatabaseStore(spark, database_url)
    database.append("things", spark.range(2), "one")
    original_fill = database._fill
    original_execute = database._execute

    def fail_after_staging(staging_table, df):
        original_fill(staging_table, df)
        original_execute("NOT SQL")

    def fail_before_swap_commit(*statements):
        original_execute(*statements, *["NOT SQL"] * (len(statements) > 1))

    failure_stubs = {"_fill": fail_after_staging, "_execute": fail_before_swap_commit}
    monkeypatch.setattr(database, failing, failure_stubs[failing])
    write_methods = {
        "replace": database.replace,
        "append": partial(database.append, load_id="one"),
    }
    with pytest.raises(Py4JJavaError, match="Syntax error"):
        write_methods[write]("things", spark.range(5, 9))
    assert collect_sorted_rows(database.read("things")) == [(0,), (1,)]
    tables_df = database.query(
        "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    assert collect_sorted_rows(tables_df) == [("THINGS",)]


def test_existing_ledger_table_keeps_identity_column(spark, database_url):
    database = DatabaseStore(spark, database_url)
    database._execute("""CREATE TABLE etl_metadata (
               run_id INT GENERATED ALWAYS AS IDENTITY PRIMARY KEY, status VARCHAR(20) NOT NULL,
               start_time TIMESTAMP, end_time TIMESTAMP, rows_processed INT)""")
    run_time = datetime(2024, 2, 2, 23)
    for status in ("success", "failed"):
        RunLedger(database).record(run_time, run_time, 7, status)
    assert collect_sorted_rows(database.read("etl_metadata")) == [
        (1, "success", run_time, run_time, 7),
        (2, "failed", run_time, run_time, 7),
    ]
    assert RunLedger(database).watermark() == run_time


def test_database_supports_schema_qualified_table_names(spark, database_url):
    database = DatabaseStore(spark, database_url)
    for _ in range(2):
        database.replace("marts.things", spark.range(1))
        database.append("marts.things", spark.range(1, 2), "one")
    assert collect_sorted_rows(database.read("marts.things")) == [(0,), (1,)]
    assert not database.exists("things")


def test_connection_url_is_converted_to_jdbc_url_without_credentials(spark):
    # Dummy credentials for testing only.
    url = "postgresql+psycopg://shop:p%40ss@db.example.test:5432/sales?ssl=1"
    database = open_store(spark, url)
    assert database.url == "jdbc:postgresql://db.example.test:5432/sales?ssl=1"
    assert (database.options["user"], database.options["password"]) == ("shop", "p@ss")

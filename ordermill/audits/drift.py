"""Distribution drift detection between a file drop and the stored tables.

Errors such as prices exported in cents, or every order marked as cancelled, violate no constraint.
They do shift a column's distribution, which the population stability index (PSI) measures.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import folded
from ordermill.operators.constraints import cast_fields
from ordermill.operators.frames import union_by_name
from ordermill.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Table
from ordermill.sources.shop import FileDrop

# By convention, a PSI below this threshold indicates no significant drift.
DRIFT_THRESHOLD = 0.1

# Additive smoothing keeps the PSI finite when a bin is empty on one side.
_SMOOTHING = 0.5
_DIGITS = 6


def _magnitude(number: Column) -> Column:
    """Return a log2 bin: the bit length of the integer part, or 0 for values below 1."""
    return F.when(number < 1, 0).otherwise(F.length(F.bin(F.floor(number))))


# The binning function for each compared column. Nulls get their own bin.
_BINNING_RULES: dict[Table, dict[str, Callable[[Column], Column]]] = {
    CUSTOMERS: {"city": folded},
    PRODUCTS: {"category": folded, "unit_price": _magnitude},
    ORDERS: {"order_date": F.weekday, "status": folded},
    ORDER_ITEMS: {"quantity": _magnitude},
}


def compute_distribution_drift(
    stored_tables: Mapping[Table, DataFrame], drop: FileDrop
) -> DataFrame:
    """Compute the PSI (``stability_index``) of each compared column, in one pass per table."""
    binned_dfs = []
    for table, raw_df in drop.items():
        binned_dfs.append(_bin_values(stored_tables[table], table, in_drop=False))
        binned_dfs.append(
            _bin_values(raw_df.select(cast_fields(table.fields)), table, in_drop=True)
        )
    in_drop = F.col("in_drop")
    by_bin = union_by_name(binned_dfs).groupBy("table_name", "column_name", "band")
    counts = by_bin.agg(
        F.count_if(~in_drop).alias("stored"), F.count_if(in_drop).alias("dropped")
    )

    # PSI is the sum of (p - q) ln(p / q) over the bin proportions p and q. The row totals cancel
    # out of the logarithm, so no extra pass is needed to compute them first.
    stored_count = F.col("stored") + _SMOOTHING
    drop_count = F.col("dropped") + _SMOOTHING
    log_ratio = F.log(drop_count / stored_count)
    psi = F.sum(drop_count * log_ratio) / F.sum(drop_count) - F.sum(
        stored_count * log_ratio
    ) / F.sum(stored_count)
    return counts.groupBy("table_name", "column_name").agg(
        F.sum("stored").alias("stored_rows"),
        F.sum("dropped").alias("drop_rows"),
        F.round(psi, _DIGITS).alias("stability_index"),
        (psi >= DRIFT_THRESHOLD).alias("drifted"),
    )


def _bin_values(df: DataFrame, table: Table, in_drop: bool) -> DataFrame:
    bins = {
        name: bin_fn(F.col(name)).cast("string")
        for name, bin_fn in _BINNING_RULES[table].items()
    }
    unpivoted = df.withColumns(bins).unpivot([], list(bins), "column_name", "band")
    return unpivoted.withColumns(
        {"table_name": F.lit(table.raw_name), "in_drop": F.lit(in_drop)}
    )

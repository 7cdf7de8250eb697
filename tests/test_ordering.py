import math
import random
from fractions import Fraction
from itertools import groupby

from pyspark.sql import functions as F

from ordermill.operators.ordering import (
    LagLead,
    ExclusivePrefixSum,
    exact_quantiles,
    with_window_columns,
    with_row_number,
)
from tests.comparison import collect_sorted_rows
from tests.shops import create_dataframe

SCHEMA = "team string, turn bigint, value bigint"


def make_skewed_rows():
    """Build two groups that span partitions (one with a null key) and several tiny groups."""
    rng = random.Random(3)
    teams = ["hot"] * 150 + [None] * 120 + list("abbcxyzz")
    return [
        (team, turn, rng.choice([None, -2, 1, 1, 5, 9]))
        for turn, team in enumerate(teams)
    ]


def test_window_columns_are_correct_across_partition_boundaries(scattered):
    expected = []
    for _, group_rows in groupby(
        collect_sorted_rows(make_skewed_rows()), key=lambda row: row[0]
    ):
        group_rows = list(group_rows)
        values = [None, *(value for *_, value in group_rows), None]
        for i, row in enumerate(group_rows):
            expected.append(
                (*row, sum(filter(None, values[: i + 1])), values[i], values[i + 2])
            )

    value_col = F.col("value")
    result_df = with_window_columns(
        create_dataframe(scattered, make_skewed_rows(), SCHEMA),
        ["turn"],
        ["team"],
        before=ExclusivePrefixSum(value_col),
        previous=LagLead(value_col),
        following=LagLead(value_col, ahead=True),
    )
    assert collect_sorted_rows(result_df) == expected


def test_row_numbers_are_contiguous_regardless_of_partitioning(scattered):
    for num_partitions in (1, 7):
        numbered_df = with_row_number(
            scattered.range(500).repartition(num_partitions), "n", [-F.col("id")]
        )
        assert collect_sorted_rows(numbered_df) == [(n, 500 - n) for n in range(500)]


def test_exact_quantiles_use_nearest_rank(scattered):
    quantiles = {
        "low": Fraction(1, 4),
        "middle": Fraction(1, 2),
        "high": Fraction(9, 10),
    }
    rows = [row for row in make_skewed_rows() if row[0] and row[2]]
    expected = []
    for team in sorted({row[0] for row in rows}):
        values = sorted(value for row_team, _, value in rows if row_team == team)
        expected.append(
            (
                team,
                *(values[math.ceil(q * len(values)) - 1] for q in quantiles.values()),
            )
        )
    result_df = exact_quantiles(
        create_dataframe(scattered, rows, SCHEMA), "team", "value", quantiles
    )
    assert collect_sorted_rows(result_df) == expected

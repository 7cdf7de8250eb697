"""Run the named queries on several shop datasets and compare with reference SQL where defined."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ordermill.catalogue import definition, has_sql_definition, discover_queries
from ordermill.operators.checks import QualityError
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
STEPS = discover_queries("steps")
STRICT_QUERIES = ("customer_analytics", "validate_strict")

# Individual steps share all their code with the jobs, so one dataset is enough to cover them.
CASES = [
    *(("awkward_shop", name) for name in QUERIES),
    *(
        ("sample_shop", name)
        for name in QUERIES
        if name not in STEPS and has_sql_definition(name)
    ),
    *(("empty_shop", name) for name in QUERIES if name not in STEPS),
    *(
        ("refunding_shop", name)
        for name in discover_queries("plans", "analytics", "models")
    ),
    *(
        ("refunding_shop", name)
        for name in STEPS
        if name.startswith(("check_", "validate_"))
    ),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, scattered):
    """Run the selected cases concurrently, since a single case would leave most cores idle."""

    def check_query(shop, folder, name):
        session = scattered if shop == "awkward_shop" else spark
        result_df = QUERIES[name](session, folder)
        if has_sql_definition(name):
            assert_matches_sql(result_df, definition(name), folder)
        else:
            assert bool(result_df.collect()) == (shop != "empty_shop")

    selected_cases = [
        (item.callspec.params["shop"], item.callspec.params["name"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (shop, name): pool.submit(
            check_query, shop, request.getfixturevalue(shop), name
        )
        for shop, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("shop", "name"), CASES)
def test_query_matches_reference_sql(comparisons, shop, name):
    if shop == "refunding_shop" and name in STRICT_QUERIES:
        with pytest.raises(QualityError, match="Revenue > 0"):
            comparisons[shop, name].result()
    else:
        comparisons[shop, name].result()

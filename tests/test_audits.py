from pyspark.sql import functions as F

from ordermill.audits.orders import find_resubmitted_orders
from ordermill.schemas import ORDER_ITEMS, ORDERS
from tests.comparison import collect_sorted_rows
from tests.shops import SMALL_SHOP, create_dataframe


def test_find_resubmitted_orders_handles_hash_collisions(spark):
    baskets = {
        1: [10, 11],
        2: [10, 12],
        3: [11, 10],
        4: [12, 10],
        5: [10, 10],
        6: [10, 12],
    }
    _, *shared_fields = SMALL_SHOP[ORDERS][0]
    orders_df = create_dataframe(
        spark, [(order_id, *shared_fields) for order_id in baskets], ORDERS.schema
    )
    lines = [
        (order_id, product_id, 1)
        for order_id, basket in baskets.items()
        for product_id in basket
    ]
    items_df = create_dataframe(
        spark, [(n, *line) for n, line in enumerate(lines)], ORDER_ITEMS.schema
    )
    resubmitted_df = find_resubmitted_orders(orders_df, items_df, line_hash=F.lit(0))
    assert [row[:2] for row in collect_sorted_rows(resubmitted_df)] == [
        (3, 1),
        (4, 2),
        (6, 2),
    ]

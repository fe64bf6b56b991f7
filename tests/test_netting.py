import pytest

from tests.comparison import assert_rows_equal, count_shuffled_rows
from tests.samples import make_invoice_line
from tillwise.operators.cancellations import match_cancellations_to_sales, net_sales
from tillwise.sources.tables import LINE_SCHEMA, create_local_df
from tillwise.storage import checkpoint_df


def test_sales_without_a_cancellation_are_shuffled_once(spark):
    sales = [
        make_invoice_line(str(i), "10001", 5, "2011-01-01 10:00", 2, i)
        for i in range(500)
    ]
    cancellation = make_invoice_line("C1", "10001", -2, "2011-01-03 10:00", 2, 7)
    transactions_df = match_cancellations_to_sales(
        create_local_df(spark, [*sales, cancellation], LINE_SCHEMA)
    )
    net_sales_df = net_sales(checkpoint_df(transactions_df))
    assert count_shuffled_rows(transactions_df) + count_shuffled_rows(
        net_sales_df
    ) == pytest.approx(500, abs=20)
    expected = [
        (customer_id, 3 if customer_id == 7 else 5) for customer_id in range(500)
    ]
    assert_rows_equal(net_sales_df.select("customer_id", "net_quantity"), expected)

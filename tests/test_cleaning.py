from datetime import date
from decimal import Decimal
from fractions import Fraction

from tests.comparison import assert_rows_equal, get_physical_plan
from tests.samples import make_invoice_line
from tillwise.operators import cleaning, labels
from tillwise.sources.tables import LINE_SCHEMA, read_table, create_local_df

INVOICE_TS = "2011-01-01 10:00"


def test_flags_alphabetic_or_listed_codes_as_services_without_trimming(spark):
    services = ["POST", "m", "Bank Charges", "c2", "test001", "TEST002", None]
    products = ["POST ", " M", "POST\n", "", "C3", "CAFÉ", "85123A", "TEST003"]
    rows = [
        make_invoice_line("1", code, 1, INVOICE_TS, 1, 1)
        for code in services + products
    ]
    flagged_df = cleaning.flag_lines(create_local_df(spark, rows, LINE_SCHEMA))
    expected = [(code, code in services) for code in services + products]
    assert_rows_equal(flagged_df.select("stock_code", "is_service"), expected)


def test_only_uppercase_c_prefix_marks_cancellation(spark):
    invoices = ["C1", "c1", " C1", "1C", "", None]
    rows = [
        make_invoice_line(invoice, "1", 1, INVOICE_TS, 1, 1) for invoice in invoices
    ]
    flagged_df = cleaning.flag_lines(create_local_df(spark, rows, LINE_SCHEMA))
    assert_rows_equal(
        flagged_df.select("invoice", "is_cancel"),
        [(invoice, invoice == "C1") for invoice in invoices],
    )


def test_outlier_trimming_can_flip_repurchase_label(worked_lines):
    valid_df = cleaning.filter_valid_lines(worked_lines)
    impact_df = cleaning.trim_label_impact(
        valid_df, cleaning.compute_revenue_cap(valid_df)
    )
    assert_rows_equal(impact_df, [(4, 1, 0, 1, 1000)])


def test_revenue_cap_just_below_max_is_not_rounded_up(spark):
    raw_df = create_local_df(
        spark,
        [make_invoice_line("1", "1", 1, INVOICE_TS, p, 1) for p in ("1", "1.001")],
        LINE_SCHEMA,
    )
    assert cleaning.compute_revenue_cap(cleaning.filter_valid_lines(raw_df)) == Decimal(
        "1.000995"
    )
    assert_rows_equal(cleaning.clean_lines(raw_df).select("revenue"), [(1,)])


def test_max_possible_revenue_keeps_full_precision(spark):
    raw_df = create_local_df(
        spark,
        [make_invoice_line("1", "1", 2**63 - 1, INVOICE_TS, "999999999.999", 1)],
        LINE_SCHEMA,
    )
    (revenue,) = cleaning.clean_lines(raw_df).select("revenue").first()
    assert Fraction(revenue) == (2**63 - 1) * Fraction("999999999.999")


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    clean_df = cleaning.clean_lines(read_table(spark, small_dir, "invoice_lines"))
    plan = get_physical_plan(labels.repurchase_labels(clean_df))
    assert "GreaterThan(quantity,0)" in plan and "IsNotNull(customer_id)" in plan
    assert "description" not in plan and "country" not in plan

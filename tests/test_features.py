import re
from datetime import datetime

import pytest

from tests.comparison import assert_rows_equal, get_physical_plan, count_shuffled_rows
from tests.samples import make_invoice_line
from tillwise.operators import features
from tillwise.operators.cleaning import clean_lines, filter_valid_lines
from tillwise.operators.labels import DEFAULT_WINDOW, LabelWindow, RollingWindows
from tillwise.sources.tables import LINE_SCHEMA, create_local_df

# Hand-computed features for customers 1 to 4 in EXAMPLE_LINES.
EXPECTED_FEATURES = {
    "recency": (0, 151, 0, 29),
    "tenure": (90, 151, 0, 29),
    "frequency": (3, 1, 1, 2),
    "n_lines": (4, 1, 2, 3),
    "n_products": (3, 1, 2, 1),
    "monetary": (70, 40, 20, 30),
    "avg_ticket": (23.3333, 40, 20, 15),
    "avg_line": (17.5, 40, 10, 10),
    "avg_qty": (2.5, 8, 1, 1),
    "std_revenue": (9.5743, 0, 7.0711, 0),
    "is_uk": (1, 0, 0, 1),
    "buys_per_month": (1, 0.1987, 30, 2.0690),
    "day_of_week_mode": (4, 5, 2, 1),
    "hour_mode": (0, 10, 9, 9),
    "weekend_ratio": (0.25, 1, 0, 0),
    "ipi_mean": (44.5, 999, 999, 0),
    "ipi_std": (20.5061, 0, 0, 0),
    "ipi_cv": (0.4608, 0, 0, 0),
    "revenue_trend": (-0.1429, 0, -1, -0.3333),
    "freq_last30d": (1, 0, 1, 2),
    "freq_last60d": (2, 0, 1, 2),
    "freq_last90d": (3, 0, 1, 2),
    "product_diversity": (1, 1, 2, 0.5),
    "revenue_per_product": (23.3333, 40, 10, 30),
    "recency_x_freq": (0, 151, 0, 58),
    "monetary_per_tenure": (0.7778, 0.2649, 20, 1.0345),
    "n_countries": (1, 1, 2, 1),
    "log_monetary": (4.2627, 3.7136, 3.0445, 3.4340),
    "log_std_revenue": (2.3584, 0, 2.0883, 0),
    "log_avg_ticket": (3.1918, 3.7136, 3.0445, 2.7726),
    "repurchase": (1, 1, 0, 0),
}


def test_features_match_hand_computed_values(worked_lines):
    features_df, feature_names = features.build_feature_table(clean_lines(worked_lines))
    features_pdf = features_df.toPandas().sort_values("customer_id")
    assert [*feature_names, "repurchase"] == list(EXPECTED_FEATURES)
    assert features_pdf["customer_id"].tolist() == [1, 2, 3, 4]
    for name, expected in EXPECTED_FEATURES.items():
        assert features_pdf[name].tolist() == pytest.approx(expected, abs=1e-4), name


def test_lines_at_or_after_cutoff_do_not_leak_into_features(worked_lines):
    valid_df = filter_valid_lines(worked_lines)
    with_future_df = features.enriched_features(valid_df).drop("repurchase")
    history_only_df = features.enriched_features(DEFAULT_WINDOW.history(valid_df)).drop(
        "repurchase"
    )
    assert_rows_equal(with_future_df, history_only_df.collect())


def test_rolling_windows_match_separate_runs_per_cutoff(worked_lines):
    valid_df = filter_valid_lines(worked_lines)
    cutoffs = (datetime(2011, 5, 1), datetime(2011, 6, 9))
    expected = [
        (cutoff, *row)
        for cutoff in cutoffs
        for row in features.enriched_features(
            valid_df, LabelWindow(cutoff, 30)
        ).collect()
    ]
    assert_rows_equal(
        features.enriched_features(valid_df, RollingWindows(cutoffs, 30)), expected
    )


def test_purchase_gaps_ignore_session_time_zone(spark, set_conf):
    # 01:30 on 2011-03-27 does not exist in London because of the DST transition.
    set_conf("spark.sql.session.timeZone", "Europe/London")
    timestamps = ["2011-03-26 02:00", "2011-03-27 01:30", "2011-03-28 01:30"]
    raw_df = create_local_df(
        spark,
        [make_invoice_line("1", "1", 1, ts, 1, 1) for ts in timestamps],
        LINE_SCHEMA,
    )
    gaps_df = features.purchase_gaps(filter_valid_lines(raw_df)).orderBy("invoice_ts")
    assert [row.gap_days for row in gaps_df.collect()] == [None, 0, 1]


def test_revenue_trend_assigns_midpoint_line_to_early_half(spark):
    timestamps = [
        "2011-01-01 00:00",
        "2011-01-02 12:00",
        "2011-01-02 12:00:00.000001",
        "2011-01-04",
    ]
    rows = [
        make_invoice_line("1", "1", 10**power, ts, 1, 1)
        for power, ts in enumerate(timestamps)
    ]
    purchases_df = features.lines_as_purchases(
        filter_valid_lines(create_local_df(spark, rows, LINE_SCHEMA))
    )
    assert_rows_equal(
        features.revenue_trend(purchases_df), [(1, 11, 1100, 1089 / 1111)]
    )


@pytest.fixture(scope="module")
def daily_purchases(spark):
    """Return January purchases where customer 1 spends N on each day N and customer 2 buys once."""
    rows = [
        make_invoice_line(str(day), "1", day, f"2011-01-{day:02}", 1, 1)
        for day in range(1, 32)
    ]
    rows.append(make_invoice_line("32", "1", 5, "2011-01-01", 1, 2))
    return features.lines_as_purchases(
        filter_valid_lines(create_local_df(spark, rows, LINE_SCHEMA))
    )


def test_purchase_date_range_is_shuffled_once_per_customer_not_per_day(daily_purchases):
    assert count_shuffled_rows(features.with_late_half_flag(daily_purchases)) == 32 + 2


def test_salts_only_skewed_customers_and_preserves_all_purchases(
    daily_purchases, monkeypatch
):
    monkeypatch.setattr(features, "PURCHASES_PER_SALT", 10)
    assert (
        count_shuffled_rows(features.with_late_half_flag(daily_purchases)) == 32 + 4 + 1
    )
    expected = [(1, 136, 360, 224 / 496), (2, 5, 0, 0.0)]
    assert_rows_equal(features.revenue_trend(daily_purchases), expected)


def test_joining_feature_groups_adds_no_shuffle(worked_lines):
    plan = get_physical_plan(features.base_features(filter_valid_lines(worked_lines)))
    # Two shuffles each for invoices, products and countries, and one for the labels.
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 7

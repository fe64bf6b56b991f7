import json
import math
from datetime import datetime

import pandas as pd
import pytest

from tests import brute_force, quick_settings
from tests.comparison import assert_rows_equal
from tests.samples import make_invoice_line
from tillwise.models.learners import NoUsableReportError, load_best_search_result
from tillwise.operators.features import BASE_FEATURES, ENRICHED_FEATURES, base_features
from tillwise.operators.labels import LabelWindow
from tillwise.plans.netting import run_netting
from tillwise.plans.scoring import run_scoring
from tillwise.queries import inputs
from tillwise.sources.tables import (
    LINE_SCHEMA,
    REPORT_SCHEMA,
    create_local_df,
    table_path,
)

QUICK_BASELINE = {
    "baselines": quick_settings.BASELINES,
    "grid": quick_settings.PARAM_GRID,
    "trials": 2,
}


def invoice_lines_path(data_dir: str) -> str:
    return table_path(data_dir, "invoice_lines")


def test_cancellations_match_latest_sale_or_are_written_as_unmatched(spark, tmp_path):
    transactions = [
        ("C0", -1, 1),
        ("1", 5, 2),
        ("3", 2, 3),
        ("2", 4, 3),
        ("C4", -1, 3),
        ("C5", -3, 9),
    ]
    rows = [
        make_invoice_line(invoice, "1", qty, f"2011-01-0{day}", 2, 7)
        for invoice, qty, day in transactions
    ]
    rows.append(make_invoice_line("C6", "1", -8, "2011-01-09", 2, None))
    create_local_df(spark, rows, LINE_SCHEMA).write.parquet(str(tmp_path / "in"))

    sales_df = run_netting(spark, str(tmp_path / "in"), str(tmp_path))

    expected_sales = [("1", 0, 5, 10), ("2", 0, 4, 8), ("3", 4, 0, 0)]
    assert_rows_equal(
        sales_df.select("invoice", "cancelled", "net_quantity", "net_revenue"),
        expected_sales,
    )
    unmatched_df = spark.read.parquet(str(tmp_path / "unmatched_cancellations"))
    assert_rows_equal(
        unmatched_df.select("invoice", "cancelled"), [("C0", 1), ("C6", 8)]
    )


def test_loads_latest_valid_report_and_raises_if_none_exists(spark):
    valid_body = (
        '{"best_model_type": "forest", "best_params": {"model": "forest", "trees": 7}}'
    )
    jan, feb, mar = (datetime(2012, month, 1) for month in (1, 2, 3))
    # The most recent reports are deliberately invalid.
    invalid_reports = [
        (4, mar, valid_body[:-1]),
        (5, mar, '{"best_model_type": "forest"}'),
    ]
    reports = [
        (9, jan, valid_body),
        (1, feb, valid_body),
        (2, feb, valid_body),
        *invalid_reports,
    ]

    result = load_best_search_result(create_local_df(spark, reports, REPORT_SCHEMA))

    assert (result.report_id, result.setting.params) == (2, {"trees": 7})
    with pytest.raises(NoUsableReportError):
        load_best_search_result(create_local_df(spark, invalid_reports, REPORT_SCHEMA))


def test_scores_all_customers_as_of_day_after_last_invoice(spark, small_dir, tmp_path):
    scores_pdf = run_scoring(
        spark, invoice_lines_path(small_dir), str(tmp_path)
    ).toPandas()
    clean_df = inputs.read_clean_lines(spark, small_dir)
    lines_pdf = clean_df.toPandas()
    as_of = (
        lines_pdf["invoice_ts"].max().normalize() + pd.Timedelta(days=1)
    ).to_pydatetime()
    train_pdf = base_features(clean_df).toPandas()
    inference_pdf = scores_pdf.merge(
        base_features(clean_df, LabelWindow(as_of)).toPandas()
    )
    feature_names = list(BASE_FEATURES)
    reference_model = brute_force.Logistic(
        train_pdf[feature_names], train_pdf["repurchase"]
    )

    assert len(inference_pdf) == lines_pdf["customer_id"].nunique() > len(train_pdf)
    assert set(scores_pdf["as_of"]) == {as_of.date()}
    assert inference_pdf["p"].to_numpy() == pytest.approx(
        reference_model.predict(inference_pdf[feature_names]), abs=1e-8
    )

from datetime import datetime
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tests.comparison import assert_rows_equal
from tests.samples import HEADER, EXAMPLE_LINES, csv_line
from tillwise import storage
from tillwise.plans import ingestion
from tillwise.sources import extract
from tillwise.sources.tables import SCHEMAS, create_local_df


def make_extract_df(spark, *csv_lines: str):
    rows = [(1, row_no, line) for row_no, line in enumerate(csv_lines)]
    return create_local_df(spark, rows, SCHEMAS["extract_rows"])


def test_malformed_records_are_rejected_with_expected_reason(spark):
    # These records are synthetic and deliberately malformed.
    expected_reasons = {
        "": "field_count",
        "1,1,1": "field_count",
        "1,1,,1,": "field_count",
        "x,x,x,x": "bad_quantity",
        ",,,+1": "bad_quantity",
        ",,, 1": "bad_quantity",
        ",,,1.00": "bad_quantity",
        ",,,١": "bad_quantity",
        ",,,9223372036854775808": "bad_quantity",
        "x,x,2011-02-29 00:00:00,": "bad_timestamp",
        ",,2011-01-01 24:00:00,": "bad_timestamp",
        ",,2011-01-01 23:59:60,": "bad_timestamp",
        ",,2011-1-1 10:00:00,": "bad_timestamp",
        ",,2011-01-01T10:00:00,": "bad_timestamp",
        "x,1e3,,": "bad_price",
        ",.5,,": "bad_price",
        ",1.2345,,": "bad_price",
        ",1000000000,,": "bad_price",
        "12.5,,,": "bad_customer",
        "nan,,,": "bad_customer",
    }
    header = "CustomerID,Price,InvoiceDate,Quantity"
    rejects_df = extract.rejected_records(
        make_extract_df(spark, header, *expected_reasons)
    )
    assert_rows_equal(rejects_df.select("csv_line", "reason"), expected_reasons.items())


def test_valid_boundary_values_load_without_trimming(spark):
    typed_fields = "-9223372036854775808.0,2012-02-29 23:59:59,-999999999.999,007.0"
    record = f'" 1","",NaN,{typed_fields},"""x"", y"'
    invoice_ts = datetime(2012, 2, 29, 23, 59, 59)
    expected = (
        " 1",
        None,
        None,
        -(2**63),
        invoice_ts,
        Decimal("-999999999.999"),
        7,
        '"x", y',
    )
    assert_rows_equal(
        extract.accepted_lines(make_extract_df(spark, HEADER, record)), [expected]
    )


def test_parses_very_long_field_with_escaped_quotes(spark):
    description = 'a "b", ' * 30_000
    record = csv_line([description, 2])
    loaded_df = extract.accepted_lines(
        make_extract_df(spark, "Description,Quantity", record)
    )
    assert_rows_equal(loaded_df.select("description", "quantity"), [(description, 2)])


def test_multiline_fields_are_preserved_across_file_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "500")
    fields = [
        "plain",
        "two\nlines",
        '\n\n"7"\n',
        "back\\",
        "1,like\n2,a,record",
        "long\n" * 400,
    ]
    rows = [(i, fields[i % 6], fields[i // 6 % 5]) for i in range(30)]
    header = ["Quantity", "Description", "Country"]
    text = "\r\n\r\n".join(csv_line(row, quote_all=True) for row in [header, *rows])
    (tmp_path / "whole.csv").write_bytes(text.encode("utf-8-sig"))
    (tmp_path / "empty.csv").touch()
    # This file is deliberately malformed: it has an unterminated quote.
    (tmp_path / "open.csv").write_text('Quantity,Description\n1,2,"x\n99,fine\n')

    loaded_df = extract.accepted_lines(extract.read_extract(spark, str(tmp_path)))

    assert_rows_equal(
        loaded_df.select("quantity", "description", "country"),
        [*rows, (99, "fine", None)],
    )


def test_ingestion_parses_once_and_cleans_up_temp_tables(spark, tmp_path, monkeypatch):
    (tmp_path / "in.csv").write_text(
        "\n".join([HEADER, *map(csv_line, EXAMPLE_LINES), "cut,short"])
    )
    parse_calls = []
    monkeypatch.setattr(
        ingestion,
        "parse_records",
        lambda df: parse_calls.append(df) or extract.parse_records(df),
    )

    def list_temp_tables() -> list[str]:
        names = storage.list_child_names(spark, storage.shared_folder(spark))
        return [name for name in names if not name.startswith("rdd-")]

    tables_before = list_temp_tables()
    loaded_df = ingestion.run_ingestion(spark, str(tmp_path / "in.csv"), str(tmp_path))
    assert_rows_equal(loaded_df, EXAMPLE_LINES)
    assert pd.read_parquet(tmp_path / "rejects")["csv_line"].tolist() == ["cut,short"]
    assert len(parse_calls) == 1 and list_temp_tables() == tables_before


def test_loads_or_quarantines_every_record_from_mixed_schema_files(spark, tmp_path):
    # The last values in most part files are deliberately invalid.
    part_files = {
        "a": {"Customer ID": [1.0, float("nan"), 12345.5, float("inf"), 2.0**63]},
        "b [1] 100%": {"CustomerID": ["2.0", "", "two"], "Invoice": [7, 8, 9]},
        "c": {" Customer ID ": [3, 4, 5], "Price": [0.1 + 0.2, None, 1e9]},
        "d": {"Customer ID": [6, 7], "InvoiceDate": ["NaN", "2011-02-30 00:00:00"]},
        "e": {"Customer ID": [8.0], "country": ["not a header"]},
        "f": {"Customer ID": [1.0]},
    }
    (tmp_path / "in").mkdir()
    for name, columns in part_files.items():
        pq.write_table(pa.table(columns), tmp_path / "in" / f"{name}.parquet")

    lines_df = ingestion.load_current_lines(spark, str(tmp_path / "in"), str(tmp_path))

    id_only_rows = [
        (customer_id, None, None, None) for customer_id in (1, None, 4, 6, 8, 1)
    ]
    populated_rows = [
        (2, "7", None, None),
        (None, "8", None, None),
        (3, None, Decimal("0.3"), None),
    ]
    assert_rows_equal(
        lines_df.select("customer_id", "invoice", "price", "country"),
        id_only_rows + populated_rows,
    )
    rejects_pdf = pd.read_parquet(tmp_path / "rejects").sort_values(["file", "row_no"])
    assert rejects_pdf["reason"].tolist() == [
        *["bad_customer"] * 4,
        "bad_price",
        "bad_timestamp",
    ]
    assert (
        rejects_pdf["file"].iloc[0].endswith("a.parquet")
        and "12345.5" in rejects_pdf["record"].iloc[0]
    )

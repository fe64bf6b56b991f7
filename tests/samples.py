"""Small test datasets. All invoice lines, scores, trials and reports are synthetic."""

import csv
import io
import json
import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession

from tillwise.sources.tables import SCHEMAS, create_local_df, table_path

UK = "United Kingdom"
HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"


def make_invoice_line(
    invoice, stock_code, quantity, timestamp, price, customer_id, country=UK
) -> tuple:
    """Build a raw invoice line, parsing the ISO timestamp and converting the price to Decimal."""
    decimal_price = None if price is None else Decimal(str(price))
    invoice_ts = datetime.fromisoformat(timestamp)
    return (
        invoice,
        stock_code,
        "TEST ITEM",
        quantity,
        invoice_ts,
        decimal_price,
        customer_id,
        country,
    )


EXAMPLE_LINES = [
    make_invoice_line(
        "1001", "10001", 2, "2011-03-11 00:00", 5, 1
    ),  # exactly on the 90-day boundary
    make_invoice_line("1001", "10002", 1, "2011-03-11 00:00", 10, 1),
    make_invoice_line("1002", "10001", 4, "2011-04-10 12:00", 5, 1),  # a Sunday
    make_invoice_line(
        "1003", "10003A", 3, "2011-06-08 15:00", 10, 1
    ),  # less than a day before the cutoff
    make_invoice_line(
        "1004", "10001", 1, "2011-06-09 00:00", 5, 1
    ),  # at the cutoff: in the label window, not history
    make_invoice_line(
        "1005", "10001", 8, "2011-01-08 10:00", 5, 2, "France"
    ),  # customer's only pre-cutoff line
    make_invoice_line(
        "1006", "10001", 1, "2011-12-06 00:00", 5, 2, "France"
    ),  # inclusive end of the label window
    make_invoice_line("1007", "10001", 1, "2011-06-08 09:00", 5, 3),
    make_invoice_line(
        "1007", "10002", 1, "2011-06-08 09:00", 15, 3, "France"
    ),  # a tie between countries
    make_invoice_line(
        "1008", "10001", 1, "2011-12-06 00:01", 5, 3
    ),  # just after the label window
    make_invoice_line("1009", "10002", 1, "2011-05-10 09:00", 10, 4),
    make_invoice_line("1009", "10002", 1, "2011-05-10 09:00", 10, 4),  # exact duplicate
    make_invoice_line(
        "1010", "10002", 1, "2011-05-10 17:00", 10, 4
    ),  # purchase gap of 0 days
    make_invoice_line(
        "1011", "10002", 100, "2011-07-01 10:00", 10, 4
    ),  # revenue outlier
    make_invoice_line(
        "1012", "10001", 1, "2011-08-01 10:00", 5, 5
    ),  # new customer after the cutoff
    make_invoice_line("C1013", "10001", 1, "2011-07-01 10:00", 5, 3),
    make_invoice_line("1014", "misc", 1, "2011-07-01 10:00", 5, 3),
    make_invoice_line("1015", "C2", 1, "2011-07-01 10:00", 5, 3),
    make_invoice_line("1016", "10001", 0, "2011-07-01 10:00", 5, 3),
    make_invoice_line("1017", "10001", 1, "2011-07-01 10:00", 0, 3),
    make_invoice_line("1018", "10001", 1, "2011-07-01 10:00", 5, None),
]

SYNTHETIC_FEATURES = ("signal", "bump", "noise", "flat")
SYNTHETIC_SCHEMA = "customer_id bigint, signal double, bump double, noise double, flat double, repurchase int"


def make_synthetic_customers(n_customers: int = 1200) -> list[tuple]:
    """Generate customers whose repurchase odds rise with ``signal`` and when ``bump`` is near 0."""
    rng = random.Random(5)
    rows = []
    for customer_id in range(n_customers):
        signal, bump, noise = (rng.gauss(0, 1) for _ in range(3))
        log_odds = 1.5 * signal + (1.2 if abs(bump) < 0.6 else -1.2)
        repurchased = rng.random() < 1 / (1 + math.exp(-log_odds))
        rows.append((customer_id, 50 + 20 * signal, bump, noise, 0.1, int(repurchased)))
    return rows


def write_tables(
    spark: SparkSession, data_dir: Path, tables: Mapping[str, Sequence[tuple]]
) -> str:
    """Write all standard tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table, schema in SCHEMAS.items():
        df = create_local_df(spark, tables.get(table, []), schema)
        df.coalesce(2).write.parquet(table_path(str(data_dir), table))
    return str(data_dir)


def csv_line(fields: Sequence, quote_all: bool = False) -> str:
    """Serialize ``fields`` to a CSV record using the standard library writer."""
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _make_edge_case_lines(rng: random.Random) -> list[tuple]:
    cutoff = datetime(2011, 6, 9)
    microsecond = timedelta(microseconds=1)
    boundaries = [cutoff + timedelta(days=days) for days in (-90, -60, -30, 0, 180)]
    boundary_timestamps = [
        boundary + offset * microsecond
        for boundary in boundaries
        for offset in (-1, 0, 1)
    ]
    codes = [
        "POST",
        "POST ",
        "m",
        "c2",
        "C3",
        "bank charges",
        "CAFÉ",
        "",
        "test001",
        "A1",
        None,
    ]
    countries = [
        UK,
        UK,
        "united kingdom",
        f"{UK} ",
        "Île",
        "Zed",
        *"abcdefghi",
        "",
        None,
    ]

    def maybe_pick(edge_cases: Sequence, default):
        return rng.choice(edge_cases) if rng.random() < 0.12 else default

    rows = []
    for invoice_no in range(330):
        customer_id = (
            7
            if invoice_no % 3 == 0
            else maybe_pick([None, -1, 2**40], rng.randrange(70))
        )
        invoice = maybe_pick(["C", "c", " C", "A"], "") + str(
            maybe_pick([1, 2], invoice_no)
        )
        invoice_ts = maybe_pick(
            boundary_timestamps,
            datetime(2010, 3, 1) + timedelta(hours=rng.randrange(15_700)),
        )
        for _ in range(rng.randint(1, 4)):
            invoice_ts += timedelta(minutes=maybe_pick([1, 600, 1439, 1440, 1441], 0))
            rows.append(
                (
                    invoice,
                    maybe_pick(
                        codes, f"{rng.randrange(9)}{rng.choice(['', 'a', 'A'])}"
                    ),
                    rng.choice(["MUG", "mug ", 'JAR, 7"', " ", None]),
                    maybe_pick([None, 0, -3, 10**12], rng.randint(1, 5)),
                    invoice_ts,
                    maybe_pick(
                        [None, Decimal(0), Decimal(-2), Decimal("0.001")],
                        Decimal("1.25"),
                    ),
                    customer_id,
                    None if customer_id == 5 else rng.choice(countries),
                )
            )
    early_outlier = make_invoice_line("0", "1", 1, "2009-10-31 23:59:59", 1, 7)
    rows += [early_outlier, *rng.choices(rows, k=60), *rows[:1] * 9]
    rng.shuffle(rows)
    return rows


def _make_edge_case_extract(lines: Sequence[tuple]) -> list[tuple]:
    # These records are deliberately corrupted.
    malformed = [
        "",
        HEADER,
        "1,2",
        "1,2,3,x,y,z,w,8",
        "1,2,3,4,2011-02-30 10:00:00,z,w,8",
    ]
    malformed += [
        "1,2,3,4,,1.2345,w,8",
        "1,2,3,4,,1,7.5,8",
        "1,2,3,4,,1,7,8,",
        ",,,,,,,",
    ]
    sheets = {
        1: [HEADER, *map(csv_line, lines), *malformed],
        2: [
            '" Price ", CustomerID ,Notes,invoice,"a,b"',
            '1.5,12.0,"x,""y""",1,2',
            '"NaN",NaN,,,',
        ],
        3: [csv_line(row, quote_all=True) for row in [HEADER.split(","), *lines]],
        4: [HEADER],
    }
    rows = [
        (sheet, row_no, text)
        for sheet in sheets
        for row_no, text in enumerate(sheets[sheet])
    ]
    return [*rows, (5, 1, csv_line(lines[0])), (5, 3, "")]


def _make_edge_case_scores(rng: random.Random) -> list[tuple]:
    scorers = {
        "forest": lambda: round(rng.random(), 1),
        "Forest": rng.random,
        "boost_leaf": lambda: rng.choice([0.0, 0.0, 1.0, 0.3, 3 * 0.1, rng.random()]),
        "boost_depth": lambda: 0.5 + rng.randrange(30) * math.ulp(0.5),
        "flat": lambda: 0.5,
    }
    rows = [
        (
            model,
            customer_id,
            rng.choice([scorer()] * 9 + [None]),
            rng.choice([0, 1] * 6 + [None]),
        )
        for model, scorer in scorers.items()
        for customer_id in range(90)
    ]
    rows += [("buyers", customer_id, rng.random(), 1) for customer_id in range(12)]
    rows += [("leavers", customer_id, rng.random(), 0) for customer_id in range(3)]
    return [*rows, ("lone", 1, 0.2, 1), ("silent", 1, None, 1)]


def _make_edge_case_fold_scores(rng: random.Random) -> list[tuple]:
    def make_row(customer_id: int) -> tuple:
        fold = customer_id % 4
        forest = None if fold == 0 else round(rng.random(), 1)
        label = 1 if fold == 3 else rng.randint(0, 1)
        boost_leaf = rng.choice([rng.random()] * 5 + [None])
        return (customer_id, fold, boost_leaf, rng.random(), forest, label)

    return [make_row(customer_id) for customer_id in range(80)]


def _make_edge_case_trials(rng: random.Random) -> list[tuple]:
    values = [None, 0.7, 0.7, 0.80005, 0.80015, 0.8125, 0.79]
    params = [
        {},
        {"trees": "100", "l2": "1e-08", "l1": "0.10"},
        {"a_b": "1", "a": "sqrt", "B": ""},
    ]
    model_types = ["forest", "boost_leaf"]
    rows = [
        (
            study,
            trial_no,
            rng.choice(model_types),
            value,
            rng.choice(params),
            1.5 * trial_no,
        )
        for study, n_trials in [(1, 40), (2, 1), (3, 6)]
        for trial_no in rng.sample(range(60), n_trials)
        for value in [None if study == 3 else rng.choice(values)]
    ]
    return rng.sample(rows * 2, len(rows) * 3 // 2)


_SEARCH_REPORTS = [
    {
        "best_model_type": "forest",
        "best_params": {"model": "forest", "trees": 5, "col_share": "0.5"},
    },
    {"best_params": {"l1": 1e-8, "rate": 0.25}, "best_cv_auc": 1},
    {"best_model_type": "boost_leaf", "top_10_trials": [{"best_params": {"trees": 1}}]},
]


def _make_report_rows(reports: Sequence[dict]) -> list[tuple]:
    valid = [
        json.dumps(report, indent=indent) for report in reports for indent in (None, 2)
    ]
    # These report bodies are deliberately corrupted.
    malformed = [
        None,
        "",
        valid[0][:-1],
        f"[{valid[0]}]",
        valid[0] + " x",
        valid[0] * 2,
        "7",
        "null",
    ]
    base_ts = datetime(2012, 1, 1)
    return [
        (i, base_ts + timedelta(days=i // 2), body)
        for i, body in enumerate(valid + malformed)
    ]

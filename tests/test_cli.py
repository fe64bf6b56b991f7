import inspect

import pandas as pd
import pytest

from tests.samples import EXAMPLE_LINES
from tillwise.cli import build_parser, main
from tillwise.sources.tables import table_path


@pytest.mark.parametrize(
    "command",
    [
        "load in out --refresh",
        "explore in out",
        "baseline in out --trials 3",
        "tune in out --trials 5 --folds 3 --base-only",
        "compare in reports out",
        "retrain in out --trials 5 --folds 3",
        "net-sales in out",
        "segment in reports out --cutoff 2011-01-01",
        "score in out --horizon-days 90",
        "merge in monday out",
        "stream revenue in out --cap 300.5 --files-per-batch 2",
    ],
)
def test_command_options_match_job_signature(command):
    options = vars(build_parser().parse_args(command.split()))
    if options.pop("cutoff", None):
        options["window"] = options.pop("horizon_days")
    inspect.signature(options.pop("job")).bind("session", **options)


def test_missing_search_report_exits_with_actionable_message(
    spark, empty_dir, tmp_path
):
    input_paths = [
        table_path(empty_dir, table) for table in ("invoice_lines", "saved_searches")
    ]
    with pytest.raises(SystemExit, match="Run the tuning job first"):
        main(["compare", *input_paths, str(tmp_path)], spark)

"""Small test corpora. All texts are synthetic, with words built from random syllables."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sources.tables import create_local_df

SYLLABLES = ("ka", "lo", "mi", "né", "ru", "sa", "tö", "vi", "we", "zu", "Ba", "Do")

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "salt",
        "block",
        "size",
        "count",
        "position",
        "cell",
        "rank",
        "words",
    ),
    *(
        "shard",
        "slot",
        "score",
        "kept",
        "fingerprint",
        "similarity",
        "taken",
        "digest",
        "a.b",
    ),
)


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (ID, text) rows: nulls, blanks, ties, duplicates, special characters and long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, generate_text(1, 60)),
        (5, generate_text(1, 60)),
        (6, generate_text(2, 60)),
        (6, generate_text(3, 60)),
        (None, generate_text(2, 60)),
        (None, None),
        (-7, "日本語 の 文 🙂 \x00 " * 20),
        (2**63 - 2, generate_text(4, 30_000)),
        (8, "la " * 500),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame with ID, text and any ``extra_schema`` columns."""
    return create_local_df(
        spark, rows, f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_preserves_other_columns(result: DataFrame, replaced: Sequence[str]) -> None:
    """Assert that columns from ``with_conflicting_columns`` are unchanged, except ``replaced``."""
    assert len(set(result.columns)) == len(result.columns)
    preserved_cols = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name not in replaced
    ]
    assert {
        value for row in result.select(preserved_cols).collect() for value in row
    } == {"mine"}

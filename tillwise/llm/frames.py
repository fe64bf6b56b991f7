"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.storage import scratch_path, materialize_parquet

NUM_SALTS = 256

# For rows with a few numeric columns, this keeps a broadcast below about 50 MB.
MAX_BROADCAST_ROWS = 200_000


def wrap_rows(docs: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name clashes, and add ``working_cols``."""
    aliased_cols = (column.alias(name) for name, column in working_cols.items())
    return docs.select(F.struct("*").alias("row"), *aliased_cols)


def unwrap_rows(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing columns of the same name."""
    replaced_names = {name.lower() for name in result_cols}
    passthrough_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    with_results = df.select(
        "row", *(column.alias(name) for name, column in result_cols.items())
    )
    return with_results.select(
        *(F.col("row")[name].alias(name) for name in passthrough_names), *result_cols
    )


def row_key(*extra_cols: str) -> Column:
    """Build a join key that identifies a document even if its id is null or shared by another text.

    The cast gives the key the exact type it has when read back from a table. Otherwise Spark would
    reshuffle rows that are already partitioned by it.
    """
    hashed_cols = ("text", *extra_cols)
    fields = ", ".join(f"{name}: long" for name in ("doc_id", *hashed_cols))
    return F.struct("doc_id", *map(F.xxhash64, hashed_cols)).cast(f"struct<{fields}>")


def deduplicate_by(df: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate deterministically by keeping the minimum row for each value of ``key_col``."""
    return (
        df.groupBy(key_col)
        .agg(F.min(F.struct(*df.columns)).alias("row"))
        .select("row.*")
    )


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once and store it as a compressed table in the shared checkpoint directory."""
    return materialize_parquet(df, scratch_path(df.sparkSession, name))


def is_small(df: DataFrame) -> bool:
    """Return whether a materialised table of narrow rows is small enough to broadcast."""
    return df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a narrow materialised table is small, else a sort-merge join."""
    return F.broadcast(df) if is_small(df) else df.hint("merge")


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str | Column,
    how: str = "inner",
    small: bool = False,
) -> DataFrame:
    """Join ``lookup`` without sending all rows of a hot key to one task. ``how`` may be ``left``.

    If the caller sets ``small``, the lookup is broadcast. Otherwise the keys are salted with a hash
    of ``spread_by``, which reads ``df`` twice. Lookup rows are replicated only for the salts that
    occur, so rare keys cost nothing extra.
    """
    if small:
        return df.join(F.broadcast(lookup), list(join_keys), how)
    salted_df = df.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS)))
    salted_lookup = (
        salted_df.select(*join_keys, "salt").distinct().join(lookup, list(join_keys))
    )
    return salted_df.join(salted_lookup, [*join_keys, "salt"], how).drop("salt")

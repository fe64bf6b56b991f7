"""Join a table with skewed keys to a lookup table with one narrow row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.storage import checkpoint_df

# Lookup rows hold a key and about a dozen numbers, so this caps a broadcast at roughly 100 MB.
MAX_BROADCAST_ROWS = 500_000
SALT_BUCKETS = 128


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``lookup`` to ``df`` without shuffling all rows of a skewed key to one task.

    The lookup is checkpointed and counted first. A small lookup is broadcast to avoid shuffling
    ``df``. A large one is replicated across all salt buckets, and ``df`` is salted by a hash of the
    ``spread_by`` column. ``how`` must be ``inner`` or ``left``.
    """
    lookup = checkpoint_df(lookup)
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), list(join_keys), how)
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(SALT_BUCKETS)))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return salted.join(replicated.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )

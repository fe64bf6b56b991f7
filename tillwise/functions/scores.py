"""Column expressions over a predicted probability ``p`` and a label ``y``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CALIBRATION_BINS = 10


def is_scored() -> Column:
    """Return whether both the prediction and the label are non-null."""
    return F.col("p").isNotNull() & F.col("y").isNotNull()


def squared_error() -> Column:
    """Return the row's squared error, its contribution to the Brier score."""
    error = F.col("p") - F.col("y")
    return error * error


def count_edges_below(value: Column, edges: list[Column]) -> Column:
    """Count the bin ``edges`` strictly below ``value``, ignoring null edges."""
    return sum((F.when(edge < value, 1).otherwise(0) for edge in edges), F.lit(0))


def calibration_bin(num_bins: int = CALIBRATION_BINS) -> Column:
    """Return the zero-based equal-width bin of ``p``. A score on an edge falls in the lower bin."""
    bin_width = 1 / num_bins
    return count_edges_below(
        F.col("p"), [F.lit(i * bin_width) for i in range(1, num_bins)]
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))

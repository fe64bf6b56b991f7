"""Standardize and assemble feature columns for model input."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ScalingParams(NamedTuple):
    """Parameters for scaling a feature as ``(value - center) / scale``."""

    center: float
    scale: float

    def apply(self, value: Column) -> Column:
        """Centre and scale ``value``."""
        return (value - self.center) / self.scale


IDENTITY_SCALING = ScalingParams(0.0, 1.0)


def feature_array(feature_cols: Sequence[str]) -> Column:
    """Assemble ``feature_cols`` into an array of doubles, preserving their order."""
    return F.expr(
        "array({})".format(", ".join(f"double(`{name}`)" for name in feature_cols))
    )


def fit_scaling(
    customers: DataFrame, feature_cols: Sequence[str]
) -> dict[str, ScalingParams]:
    """Compute each feature's mean and population stddev. Constant features get a scale of 1."""
    moments = customers.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in feature_cols)
    ).first()
    return {
        name: ScalingParams(mean or 0.0, stddev or 1.0)
        for name, (mean, stddev) in zip(feature_cols, moments, strict=True)
    }


def standardize(
    customers: DataFrame, scalings: Mapping[str, ScalingParams]
) -> DataFrame:
    """Replace each feature with its centred and scaled value."""
    return customers.withColumns(
        {name: s.apply(F.col(name)) for name, s in scalings.items()}
    )

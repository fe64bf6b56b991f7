"""Upserts on plain Parquet, for deployments without a transactional table format."""

from collections import Counter
from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.sources.tables import create_local_df
from tillwise.storage import OwnedFolders, list_child_names, is_write_complete

BUCKETS = 16

# A bucket is compacted into a single snapshot once it spans this many versions.
COMPACT_EVERY = 16

# How many versions back ``read`` can time travel. A replay needs only the previous version.
RETAINED_VERSIONS = 8


class _Layer(NamedTuple):
    """A committed folder holding one version's delta or full snapshot of ``buckets``."""

    folder: str
    version: int
    is_full: bool
    buckets: frozenset[int]


class KeyedTable:
    """A versioned Parquet table with one current row per non-null key.

    Rows are hash-partitioned into ``buckets`` on the first key column and sorted by key. Each
    upsert writes only its changed rows, to a folder named after its version. Readers ignore
    uncommitted folders, and rewriting the latest version overwrites it, so a job can safely restart
    at any point. Only buckets that change are compacted. Superseded data is deleted if this
    instance wrote it; ``superseded`` lists the obsolete folders left by earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str,
        buckets: int = BUCKETS,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = key
        self.schema = schema
        self.buckets = buckets
        self._partition = f"bucket_of_{buckets}"
        self._own = OwnedFolders(spark)

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Upsert ``changes_df`` as ``version``. It must have at most one row per key."""
        self._write(changes_df, version, "changes")
        layers = self._layers()
        layer_counts = Counter(
            bucket
            for layer in _select_required_layers(layers, version - 1)
            for bucket in layer.buckets
        )
        if buckets_to_compact := [
            bucket for bucket, count in layer_counts.items() if count >= COMPACT_EVERY
        ]:
            # Compact the previous version, which is final; this one may be replayed with other rows.
            self._write(self.read(version - 1, buckets_to_compact), version - 1, "full")
        for folder, child in self._superseded(layers):
            self._own.release(folder, child)

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the distinct buckets that the keys in ``df`` hash to."""
        return [bucket for (bucket,) in df.select(self._bucket()).distinct().collect()]

    def read(
        self, as_of: int | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table at version ``as_of`` (default: latest), optionally only ``buckets``."""
        layer_dfs = [
            self._read(layer)
            for layer in _select_required_layers(self._layers(), as_of, buckets)
        ]
        if not layer_dfs:
            return create_local_df(self.spark, [], self.schema)
        return self._overlay(layer_dfs[0], layer_dfs[1:])

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((layer.version for layer in self._layers()), default=-1)

    def superseded(self) -> list[str]:
        """List the folders no longer needed by any of the last ``RETAINED_VERSIONS`` versions."""
        return [
            "/".join(filter(None, parts)) for parts in self._superseded(self._layers())
        ]

    def _superseded(self, layers: Sequence[_Layer]) -> list[tuple[str, str | None]]:
        oldest_retained = (
            max((layer.version for layer in layers), default=0) - RETAINED_VERSIONS
        )
        buckets_in_use = {
            layer.folder: layer.buckets
            for layer in _select_required_layers(layers, oldest_retained)
        }
        obsolete_paths = []
        for layer in (layer for layer in layers if layer.version <= oldest_retained):
            if layer.folder in buckets_in_use:
                unused_buckets = layer.buckets - buckets_in_use[layer.folder]
                obsolete_paths += [
                    (layer.folder, f"{self._partition}={bucket}")
                    for bucket in unused_buckets
                ]
            else:
                obsolete_paths.append((layer.folder, None))
        return obsolete_paths

    def _layers(self) -> list[_Layer]:
        """List all committed layers, oldest first."""
        layers = []
        for name in list_child_names(self.spark, self.path):
            folder, (version_str, _, kind) = f"{self.path}/{name}", name.partition("-")
            if version_str.isdigit() and is_write_complete(self.spark, folder):
                layers.append(
                    _Layer(
                        folder,
                        int(version_str),
                        kind == "full",
                        self._buckets_in(folder),
                    )
                )
        return layers

    def _buckets_in(self, folder: str) -> frozenset[int]:
        names = [
            name for name in list_child_names(self.spark, folder) if name[0] not in "._"
        ]
        if not all(name.startswith(f"{self._partition}=") for name in names):
            raise ValueError(
                f"The table at {self.path} does not have {self.buckets} buckets."
            )
        return frozenset(int(name.partition("=")[2]) for name in names)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key[0]), F.lit(self.buckets)).alias(
            self._partition
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        bucketed_df = df.select(*StructType.fromDDL(self.schema).names, self._bucket())
        sorted_df = bucketed_df.hint("rebalance", self._partition).sortWithinPartitions(
            self._partition, *self.key
        )
        writer = sorted_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        folder = self._own.claim(f"{self.path}/{version:010d}-{kind}")
        writer.partitionBy(self._partition).parquet(folder)

    def _read(self, layer: _Layer) -> DataFrame:
        folders = (
            f"{layer.folder}/{self._partition}={bucket}"
            for bucket in sorted(layer.buckets)
        )
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _overlay(
        self, base_df: DataFrame, change_dfs: Sequence[DataFrame]
    ) -> DataFrame:
        if not change_dfs:
            return base_df
        dfs_with_age = (
            df.withColumn("_age", F.lit(-index)) for index, df in enumerate(change_dfs)
        )
        latest_df = (
            reduce(DataFrame.unionByName, dfs_with_age)
            .groupBy(*self.key)
            .agg(F.min_by(F.struct(*base_df.columns), "_age").alias("row"))
            .select("row.*")
        )
        return (
            base_df.join(latest_df, list(self.key), "left_anti")
            .select(*base_df.columns)
            .union(latest_df)
        )


def _select_required_layers(
    layers: Sequence[_Layer], as_of: int | None, buckets: Collection[int] | None = None
) -> list[_Layer]:
    """Select each bucket's latest full snapshot and subsequent deltas, up to ``as_of``."""
    required_layers, covered_buckets = [], set()
    for layer in reversed(layers):
        if as_of is None or layer.version <= as_of:
            requested_buckets = (
                layer.buckets
                if buckets is None
                else layer.buckets.intersection(buckets)
            )
            if requested_buckets - covered_buckets:
                required_layers.append(
                    layer._replace(buckets=requested_buckets - covered_buckets)
                )
            if layer.is_full:
                covered_buckets |= layer.buckets
    return required_layers[::-1]

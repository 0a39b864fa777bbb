"""A keyed, merge-on-read Parquet table with exactly-once upserts and per-bucket compaction."""

import json
import re
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, pmod, xxhash64
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from riskloom.errors import InputError
from riskloom.operators.keyed import KeySet, get_first_row_per_key
from riskloom.sources import files

DELETED_COLUMN = "_deleted"

# Number of buckets in a new table. Defaults to one per cluster core.
NUM_BUCKETS_CONFIG_KEY = "spark.riskloom.table.parts"

# A bucket is compacted once it has this many delta segments. Its base segment is rewritten only if
# the deltas reach this fraction of its row count, which bounds write amplification.
COMPACTION_THRESHOLD = 8
REWRITE_FRACTION = 0.25

# Batch ID of the initial load. It is not a valid ID for callers, so it cannot collide with theirs.
_INITIAL_BATCH_ID = "+start"


class _Commit(NamedTuple):
    sequence: int
    kind: str
    attempt: str
    delivery: str

    @property
    def name(self) -> str:
        return f"{self.sequence:010d}.{self.kind}.{self.attempt}.{self.delivery}"


class _Segment(NamedTuple):
    """The data that one commit wrote to one bucket."""

    commit: str
    n_rows: int


# Maps each bucket to its base segment followed by its delta segments.
_SegmentsByBucket = dict[int, list[_Segment]]


def _commit_marker_path(folder: str, sequence: int) -> str:
    return files.join(folder, "commits", f"{sequence:010d}")


def _count_commits(spark: SparkSession, folder: str) -> int:
    """Count commits by exponential search, which relies on sequence numbers having no gaps."""

    def is_missing(sequence: int) -> bool:
        return not files.exists(spark, _commit_marker_path(folder, sequence))

    upper_bound = 1
    while not is_missing(upper_bound - 1):
        upper_bound *= 2
    return bisect_left(
        range(upper_bound - 1), True, lo=upper_bound // 2, key=is_missing
    )


def _read_manifest(spark: SparkSession, folder: str, sequence: int) -> dict:
    return json.loads(files.read_text(spark, _commit_marker_path(folder, sequence)))


class UpsertTable:
    """A single-writer table that holds one current row per key and is updated in named batches.

    Each batch is written to its own folder and becomes visible once its marker exists in
    ``commits``. Readers therefore never see a partial write, and a replayed batch is skipped.
    Rows with the same key are deduplicated by the highest ``recency`` column values, then by the
    latest commit. Each ``lasting`` column keeps its maximum across all versions of the key.

    Rows are bucketed by a hash of the first key column and sorted by key within each file.
    The commit history is never listed, so the table stays fast even after a million batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        recency: Sequence[str] = (),
        lasting: Sequence[str] = (),
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self.recency = recency
        self.lasting = lasting
        self.compact_after = compact_after

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "UpsertTable":
        """Open an existing table using the manifest of its latest commit."""
        n_commits = _count_commits(spark, folder)
        if not n_commits:
            raise InputError(f"nothing has been delivered to {folder}")
        manifest = _read_manifest(spark, folder, n_commits - 1)
        schema = StructType.fromJson(manifest["schema"])
        return cls(
            spark,
            folder,
            schema,
            manifest["keys"],
            manifest["recency"],
            manifest["lasting"],
        )

    @classmethod
    def of(cls, df: DataFrame, folder: str, key: str) -> "UpsertTable":
        """Create a table from a DataFrame to serve repeated lookups of a few keys."""
        table = cls(df.sparkSession, folder, df.schema, [key])
        table.start(df)
        return table

    def is_empty(self) -> bool:
        """Return whether the table has no commits yet."""
        return not files.exists(self.spark, _commit_marker_path(self.folder, 0))

    def has(self, batch_id: str) -> bool:
        """Return whether the batch has been committed. Raise ``InputError`` for an invalid ID."""
        if not re.fullmatch(r"[\w.-]+", batch_id):
            raise InputError(
                f"name a delivery with letters, digits, '.', '_' or '-': {batch_id!r}"
            )
        return self._commit_of(batch_id) is not None

    def start(self, df: DataFrame) -> None:
        """Write the initial load (one row per key) unless the table already has a commit."""
        if self.is_empty():
            self._commit("changes", _INITIAL_BATCH_ID, df)

    def upsert(self, batch_id: str, df: DataFrame) -> None:
        """Upsert a batch of at most one row per key. Rows with ``_deleted`` true delete their key."""
        if not self.has(batch_id):
            self._compact(batch_id, self._commit("changes", batch_id, df))

    def read(self) -> DataFrame:
        """Return the current snapshot, shuffling only rows whose key appears in a delta segment."""
        _, buckets = self._parts()
        base_df = self._scan(
            {bucket: segments[:1] for bucket, segments in buckets.items()}
        )
        if not _has_delta_segments(buckets):
            return self._visible(base_df)
        delta_df = self._scan(
            {bucket: segments[1:] for bucket, segments in buckets.items()}
        )
        changed_keys = KeySet(delta_df, *self.keys)
        unchanged_df = changed_keys.others(base_df)
        versions_df = changed_keys.matching(base_df).unionByName(delta_df)
        return self._visible(unchanged_df.unionByName(self._newest(versions_df)))

    def delivered(self, batch_id: str) -> DataFrame:
        """Return the rows upserted by a batch, including any that have since been superseded."""
        commit = self._commit_of(batch_id)
        return self._visible(self._read_folders([commit.name] if commit else []))

    def look_up(self, lookup_keys: KeySet, before: str | None = None) -> DataFrame:
        """Return the rows whose leading key columns match ``lookup_keys``.

        Reads the current snapshot, or the one preceding batch ``before`` if given. Only the
        buckets that the requested keys hash to are scanned.
        """
        n_buckets, buckets = self._parts(before)
        bucket_ids = (
            lookup_keys.rows.select(collect_set(self._part(n_buckets))).first()[0]
            if buckets
            else []
        )
        buckets = {bucket: buckets[bucket] for bucket in buckets.keys() & bucket_ids}
        versions_df = lookup_keys.matching(self._scan(buckets), spread_by=self.keys)
        return self._visible(
            self._newest(versions_df) if _has_delta_segments(buckets) else versions_df
        )

    def having(self, lookup_values: KeySet) -> DataFrame:
        """Return the current rows that match ``lookup_values`` on non-key columns.

        The filter and key columns are scanned in all buckets, the rest only in buckets with a match.
        """
        matched_versions_df = lookup_values.matching(
            self._scan(self._parts()[1]), spread_by=self.keys
        )
        current_df = self.look_up(KeySet(matched_versions_df, *self.keys))
        return lookup_values.matching(current_df, spread_by=self.keys).selectExpr(
            *self.schema.names
        )

    def _attempts(self, batch_id: str) -> str:
        return files.join(self.folder, "attempts", f"delivery={batch_id}")

    def _commit_of(self, batch_id: str) -> _Commit | None:
        """Return the batch's first write attempt that is confirmed by a commit marker, if any."""
        for commit_name in files.list_markers(self.spark, self._attempts(batch_id)):
            sequence_str, *other_fields = commit_name.split(".", 3)
            sequence = int(sequence_str)
            marker_exists = files.exists(
                self.spark, _commit_marker_path(self.folder, sequence)
            )
            if (
                marker_exists
                and _read_manifest(self.spark, self.folder, sequence)["commit"]
                == commit_name
            ):
                return _Commit(sequence, *other_fields)
        return None

    def _parts(self, before: str | None = None) -> tuple[int, _SegmentsByBucket]:
        """Return the bucket count and the segments of each non-empty bucket."""
        cutoff_commit = self._commit_of(before) if before else None
        n_commits = (
            cutoff_commit.sequence
            if cutoff_commit
            else _count_commits(self.spark, self.folder)
        )
        if not n_commits:
            configured_count = self.spark.conf.get(NUM_BUCKETS_CONFIG_KEY, None)
            return (
                int(configured_count or self.spark.sparkContext.defaultParallelism),
                {},
            )
        manifest = _read_manifest(self.spark, self.folder, n_commits - 1)
        buckets = {
            int(bucket): [_Segment(*s) for s in segments]
            for bucket, segments in manifest["parts"].items()
        }
        return manifest["n_parts"], buckets

    def _part(self, n_buckets: int) -> Column:
        key_field = self.schema[self.keys[0]]
        return pmod(
            xxhash64(col(key_field.name).cast(key_field.dataType)), lit(n_buckets)
        )

    def _commit(
        self,
        kind: str,
        batch_id: str,
        df: DataFrame,
        replace_from: Mapping[int, int] | None = None,
    ) -> _SegmentsByBucket:
        """Write the rows as new segments in their buckets and publish the commit.

        ``replace_from`` maps a bucket to the index from which its existing segments are replaced.
        """
        n_buckets, buckets = self._parts()
        commit = _Commit(
            _count_commits(self.spark, self.folder),
            kind,
            files.generate_unique_name(),
            batch_id,
        )
        data_path = files.join(self.folder, "rows", commit.name)
        deleted_expr = (
            DELETED_COLUMN
            if DELETED_COLUMN in df.columns
            else f"false AS {DELETED_COLUMN}"
        )
        versioned_df = df.selectExpr(
            *self.schema.names, f"{commit.sequence}L AS _sequence", deleted_expr
        )
        # Rebalancing lets multiple tasks write a bucket that is skewed by a hot key.
        bucketed_df = versioned_df.withColumn("_part", self._part(n_buckets)).hint(
            "rebalance", "_part"
        )
        sorted_df = bucketed_df.sortWithinPartitions("_part", *self.keys)
        sorted_df.write.partitionBy("_part").parquet(data_path)

        for bucket, start_index in (replace_from or {}).items():
            del buckets[bucket][start_index:]
        written_df = self.spark.read.schema("_sequence bigint, _part int").parquet(
            data_path
        )
        for bucket, n_rows in written_df.groupBy("_part").count().collect():
            buckets.setdefault(bucket, []).append(_Segment(commit.name, n_rows))
        manifest = {
            "commit": commit.name,
            "schema": self.schema.jsonValue(),
            "keys": self.keys,
            "recency": self.recency,
            "lasting": self.lasting,
            "n_parts": n_buckets,
            "parts": buckets,
        }
        files.publish_text(
            self.spark, files.join(self._attempts(batch_id), commit.name)
        )
        files.publish_text(
            self.spark,
            _commit_marker_path(self.folder, commit.sequence),
            json.dumps(manifest),
        )
        return buckets

    def _compact(self, batch_id: str, buckets: _SegmentsByBucket) -> None:
        replace_from = {
            bucket: int(
                sum(delta.n_rows for delta in segments[1:])
                < REWRITE_FRACTION * segments[0].n_rows
            )
            for bucket, segments in buckets.items()
            if len(segments) > self.compact_after
        }
        if not replace_from:
            return

        def merge_segments(start_index: int) -> DataFrame:
            bucket_ids = (
                bucket for bucket in replace_from if replace_from[bucket] == start_index
            )
            return self._newest(
                self._scan(
                    {bucket: buckets[bucket][start_index:] for bucket in bucket_ids}
                )
            )

        # Tombstones must be retained until the base segment with the deleted row is rewritten.
        compacted_df = (
            merge_segments(0).filter(f"NOT {DELETED_COLUMN}").union(merge_segments(1))
        )
        self._commit("merged", batch_id, compacted_df, replace_from)

    def _scan(self, buckets: _SegmentsByBucket) -> DataFrame:
        return self._read_folders(
            f"{segment.commit}/_part={bucket}"
            for bucket, segments in buckets.items()
            for segment in segments
        )

    def _read_folders(self, relative_paths: Iterable[str]) -> DataFrame:
        metadata_fields = [
            StructField("_sequence", LongType()),
            StructField(DELETED_COLUMN, BooleanType()),
        ]
        paths = [files.join(self.folder, "rows", path) for path in relative_paths]
        return self.spark.read.schema(
            StructType([*self.schema, *metadata_fields])
        ).parquet(*paths)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        max_cols = {
            name: F.max(name).over(Window.partitionBy(*self.keys))
            for name in self.lasting
        }
        order_by = [desc(name) for name in (*self.recency, "_sequence")]
        return get_first_row_per_key(
            versions_df.withColumns(max_cols), self.keys, order_by
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(f"NOT {DELETED_COLUMN}").selectExpr(*self.schema.names)


def _has_delta_segments(buckets: _SegmentsByBucket) -> bool:
    return any(len(segments) > 1 for segments in buckets.values())

"""Read and write Parquet tables according to their contracts.

Unless noted otherwise, writes are idempotent: retrying an interrupted write gives the same result as a clean run.
Replacement rows are staged in a write-ahead journal, so a failure while computing them leaves the table unchanged.
If a job fails while applying them, readers get them from the journal and the next write replays the pending entry.
Plain Parquet has no locking, so a merge target must have only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from loadlens.errors import MissingInputError
from loadlens.execution import cached, core_count, estimate_input_bytes
from loadlens.functions.columns import quoted
from loadlens.functions.times import timestamp_literal, to_utc_or_now
from loadlens.operators.quality import schema_hash
from loadlens.storage import files
from loadlens.storage.contracts import APPEND_ID, TableContract

Resolver = Callable[[DataFrame, DataFrame], DataFrame]
# A static spec of the leading partition to overwrite (empty for the whole table), or None for dynamic overwrite.
OverwriteScope = dict[str, int] | None

SMALL_INPUT_BYTES = 32 * 2**20

# Spark ignores paths whose names start with an underscore or a dot.
_VISIBLE_GLOB = "[^_.]*"
_JOURNAL_DIR = "_journal"
_OVERWRITE_SCOPE_MARKER = "_OVERWRITES"
_REPLAYED_MARKER = "_REPLAYED"
_SCHEMAS_DIR = "_schemas"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``path`` that conforms to ``contract``."""

    spark: SparkSession
    contract: TableContract
    path: str
    deals_first_merge: bool = True

    def filled_as_dealt(self) -> Table:
        """Return a copy that skips the shuffle when merging into an empty table.

        Use it when each input task already holds rows for only a few table partitions.
        """
        return Table(self.spark, self.contract, self.path, deals_first_merge=False)

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the required columns."""
        null_exprs = [
            f"cast(null as {data_type}) as {name}"
            for name, data_type in self.contract.columns.items()
        ]
        return self.spark.range(1).selectExpr(*null_exprs).limit(0)

    def read(self) -> DataFrame:
        """Read the table, raising if it does not exist."""
        if not self.exists():
            raise MissingInputError(f"No table {self.contract.name} at {self.path}")
        return self.read_if_any()

    def read_if_any(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return self._as_rows(self._with_journal(self._scan(self.path)))

    def read_between(self, start: datetime | None, end: datetime | None) -> DataFrame:
        """Read an inclusive time range from a date-partitioned table. Return no rows if either bound is None."""
        if start is None or end is None:
            return self.no_rows()
        date_filter = col("date").between(
            to_utc_or_now(start).date(), to_utc_or_now(end).date()
        )
        time_filter = col(self.contract.time_column).between(
            timestamp_literal(start), timestamp_literal(end)
        )
        return self._as_rows(
            self._with_journal(self._scan(self.path)).filter(date_filter & time_filter)
        )

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` belong to, without listing any other partition."""
        return self.read_partitions(df.withColumns(self.contract.derived_partitions()))

    def read_partitions(self, partitions_df: DataFrame) -> DataFrame:
        """Read the partitions whose values are listed in ``partitions_df``."""
        partition_by = list(self.contract.partition_by)
        if not partition_by:
            return self.read_if_any()
        partitions_df = partitions_df.select(partition_by).distinct()
        path_exprs = [
            f"'{name}=' || coalesce(string({name}), '{_HIVE_DEFAULT_PARTITION}')"
            for name in partition_by
        ]
        # Safe to collect: one short path per partition takes less memory than Spark's own file listing.
        partition_paths = [
            "/".join(segments)
            for segments in partitions_df.selectExpr(*path_exprs).collect()
        ]
        if not partition_paths:
            return self.no_rows()
        existing_df = self._scan(
            files.join(self.path, "{" + ",".join(partition_paths) + "}")
        )
        if self._stopped_writes():
            existing_df = self._with_journal(existing_df).join(
                partitions_df, partition_by, "left_semi"
            )
        return self._as_rows(existing_df)

    def overwrite(self, df: DataFrame, **partition_spec: int) -> None:
        """Overwrite the whole table, or only the leading partition given by ``partition_spec``."""
        self._commit(df, partition_spec)

    def replace_partitions(self, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in ``df``, leaving other partitions untouched."""
        self.complete_stopped_writes()
        self._write_partitions(self._laid_out(df))

    def rewrite(self, df: DataFrame) -> None:
        """Like ``replace_partitions``, but journaled: rows derived from this table can't be recomputed on retry."""
        self._commit(df, None)

    def rewrite_as_dealt(self, df: DataFrame) -> None:
        """Like ``rewrite``, but without the shuffle: each task writes one file per table partition in its input."""
        self._commit(df, None, deal=False)

    def merge(self, df: DataFrame, resolver: Resolver) -> None:
        """Rewrite the partitions affected by ``df`` with the result of ``resolver(existing_df, df)``.

        If the table has no data files yet, ``df`` is written without calling ``resolver``.
        """
        self.complete_stopped_writes()
        if not self._has_files():
            self._write_partitions(self._laid_out(df, self.deals_first_merge))
            return
        with cached(df):
            self.rewrite(
                resolver(self.read_partitions_of(df), self.contract.conform(df))
            )

    def complete_stopped_writes(self) -> None:
        """Replay pending journal entries. Writes call this first so that a replay never overwrites newer data."""
        for entry_path, scope in self._stopped_writes():
            self._put_in_place(self.spark.read.parquet(entry_path), scope)
            files.write_text(self.spark, files.join(entry_path, _REPLAYED_MARKER), "")

    def upsert(self, df: DataFrame) -> None:
        """Insert ``df``, replacing existing rows with the same key. ``df`` must be unique on the key."""
        key_columns = list(self.contract.key)

        def replace_by_key(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(updates_df, key_columns, "left_anti").unionByName(
                updates_df, allowMissingColumns=True
            )

        self.merge(df, replace_by_key)

    def upsert_changed(self, df: DataFrame) -> None:
        """Upsert only new or changed rows, skipping unchanged partitions. Use when most of ``df`` is already stored."""
        self.complete_stopped_writes()
        if not self._has_files():
            self.upsert(df)
            return
        with cached(self.contract.conform(df)) as updates_df:
            existing_df = updates_df.limit(0).unionByName(
                self.read_partitions_of(updates_df), allowMissingColumns=True
            )
            join_conditions = [
                updates_df[quoted(name)].eqNullSafe(col(f"stored.{quoted(name)}"))
                for name in updates_df.columns
            ]
            self.upsert(
                updates_df.join(
                    existing_df.select(struct("*").alias("stored")),
                    join_conditions,
                    "left_anti",
                )
            )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without modifying existing files. Not idempotent; see ``append_new``.

        Each append writes its own partition. Spark's append mode would share a staging directory with earlier
        writes and commit any files left there by an interrupted one.
        """
        if not self.contract.append_only:
            raise ValueError(f"{self.contract.name} is not an append-only table")
        self._write_partitions(
            self._laid_out(df).withColumn(APPEND_ID, lit(f"a{uuid.uuid4().hex}")),
            APPEND_ID,
        )

    def add_files(self, df: DataFrame) -> None:
        """Write ``df`` in Spark's append mode. Retries create duplicates, which the maintenance job removes."""
        self.complete_stopped_writes()
        writer = self._laid_out(df.select(*self.contract.columns)).write
        writer.parquet(
            self.path,
            mode="append",
            partitionBy=list(self.contract.partition_by),
            compression="snappy",
        )

    def append_new(self, df: DataFrame) -> None:
        """Append the rows whose key is not in the table yet. A key must always map to the same partition."""
        if not self._has_files():
            self.append(df)
            return
        with cached(df):
            # IDs increase over time, so filtering on their range lets the scan skip nearly all earlier appends.
            id_column = self.contract.key[-1]
            min_id, max_id = (
                column[0].as_py()
                for column in df.agg(F.min(id_column), F.max(id_column)).toArrow()
            )
            existing_df = self.read_partitions_of(df).filter(
                col(id_column).between(lit(min_id), lit(max_id))
            )
            self.append(df.join(existing_df, list(self.contract.key), "left_anti"))

    def _commit(self, df: DataFrame, scope: OverwriteScope, deal: bool = True) -> None:
        self.complete_stopped_writes()
        prepared_df = self._laid_out(df, deal)
        if not self._has_files():
            self._put_in_place(prepared_df, scope)
            return
        with files.working_folder(
            self.spark, self._journal, "write", keep_on_failure=True
        ) as entry_path:
            files.write_text(
                self.spark,
                files.join(entry_path, _OVERWRITE_SCOPE_MARKER),
                json.dumps(scope),
            )
            prepared_df.write.parquet(entry_path, mode="append")
            self._put_in_place(
                self.spark.read.schema(prepared_df.schema).parquet(entry_path), scope
            )

    def _put_in_place(self, prepared_df: DataFrame, scope: OverwriteScope) -> None:
        if scope is None:
            self._write_partitions(prepared_df)
            return
        target_path = files.join(
            self.path, *(f"{name}={value}" for name, value in scope.items())
        )
        inner_partitions = [
            name for name in self.contract.partition_by if name not in scope
        ]
        output_df = self._sorted(prepared_df).drop(*scope)
        output_df.write.parquet(
            target_path,
            mode="overwrite",
            partitionBy=inner_partitions,
            compression="snappy",
        )
        if not files.glob_exists(self.spark, files.join(target_path, _VISIBLE_GLOB)):
            # An empty partitioned write creates no data files, so add an empty one for readers that infer the schema.
            default_partition_path = files.join(
                target_path,
                *(f"{name}={_HIVE_DEFAULT_PARTITION}" for name in inner_partitions),
            )
            output_df.drop(*inner_partitions).limit(0).write.parquet(
                default_partition_path
            )
        self._note_schema(prepared_df.schema)

    @property
    def _journal(self) -> str:
        """The journal path. It is outside the table directory, which a full overwrite clears."""
        database_path, _, name = self.path.rpartition("/")
        return files.join(database_path, _JOURNAL_DIR, name)

    def _stopped_writes(self) -> list[tuple[str, OverwriteScope]]:
        return [
            (
                entry_path,
                json.loads(
                    files.read_text(
                        self.spark, files.join(entry_path, _OVERWRITE_SCOPE_MARKER)
                    )
                ),
            )
            for entry_path in files.list_committed_folders(self.spark, self._journal)
            if not files.exists(self.spark, files.join(entry_path, _REPLAYED_MARKER))
        ]

    def _with_journal(self, df: DataFrame) -> DataFrame:
        """Apply pending journal entries to ``df`` at read time, without modifying any files."""
        partition_by = list(self.contract.partition_by)
        for entry_path, scope in self._stopped_writes():
            journal_df = self.spark.read.parquet(entry_path)
            if scope is None and partition_by:
                df = df.join(
                    journal_df.select(partition_by).distinct(),
                    partition_by,
                    "left_anti",
                )
            else:
                df = df.filter(
                    " or ".join(
                        f"{name} != {value}" for name, value in (scope or {}).items()
                    )
                    or "false"
                )
            df = df.unionByName(journal_df, allowMissingColumns=True)
        return df

    def _scan(self, pattern: str) -> DataFrame:
        """Read the directories that match ``pattern``, including their partition columns."""
        if not files.glob_exists(self.spark, files.join(pattern, _VISIBLE_GLOB)):
            return self.no_rows().withColumns(self.contract.derived_partitions())
        reader = self.spark.read.option("basePath", self.path)
        schema = self._noted_schema() if self.contract.open else self.contract.schema
        return (
            reader.schema(schema) if schema else reader.option("mergeSchema", True)
        ).parquet(pattern)

    def _as_rows(self, df: DataFrame) -> DataFrame:
        return self.contract.conform(df.drop(*self.contract.derived_partitions()))

    def _note_schema(self, schema: StructType) -> None:
        """Record each write schema of an open-schema table, so reads don't have to scan every Parquet footer."""
        path = files.join(self.path, _SCHEMAS_DIR, f"{schema_hash(schema)}.json")
        if self.contract.open and not files.exists(self.spark, path):
            files.write_text(self.spark, path, schema.json())

    def _noted_schema(self) -> StructType | None:
        json_schemas = [
            files.read_text(self.spark, path)
            for path in files.list_children(
                self.spark, files.join(self.path, _SCHEMAS_DIR)
            )
        ]
        if not json_schemas or not all(json_schemas):
            return None
        return StructType(
            list(
                {
                    f.name: f
                    for text in json_schemas
                    for f in StructType.fromJson(json.loads(text))
                }.values()
            )
        )

    def _has_files(self) -> bool:
        return files.glob_exists(self.spark, files.join(self.path, _VISIBLE_GLOB))

    def _laid_out(self, df: DataFrame, deal: bool = True) -> DataFrame:
        """Conform, repartition and sort ``df`` to write a few evenly sized files per partition.

        Pass ``deal=False`` to skip repartitioning.
        """
        partition_by = self.contract.partition_by
        df = self.contract.conform(df).withColumns(self.contract.derived_partitions())
        if not (partition_by and deal):
            return self._sorted(df)
        # Rebalancing splits large partitions across tasks, but would coalesce a small write into a single task.
        if estimate_input_bytes(df) <= SMALL_INPUT_BYTES:
            return self._sorted(df.repartition(core_count(self.spark), *partition_by))
        return self._sorted(df.hint("rebalance", *partition_by))

    def _sorted(self, df: DataFrame, *inner_partitions: str) -> DataFrame:
        sort_columns = dict.fromkeys(
            [*self.contract.partition_by, *inner_partitions, *self.contract.key]
        )
        return df.sortWithinPartitions(*sort_columns) if sort_columns else df

    def _write_partitions(self, df: DataFrame, *inner_partitions: str) -> None:
        if self.contract.open and (self._noted_schema() or not self._has_files()):
            self._note_schema(df.schema)
        self._sorted(df, *inner_partitions).write.option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(
            self.path,
            mode="overwrite",
            partitionBy=[*self.contract.partition_by, *inner_partitions],
            compression="snappy",
        )

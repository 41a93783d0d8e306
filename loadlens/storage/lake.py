"""The data lake root, where jobs store their tables, models, documents and streaming checkpoints."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loadlens.execution import ensure_shared_dir
from loadlens.storage import files
from loadlens.storage.contracts import TableContract
from loadlens.storage.table import Table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """A data lake that stores the table ``<database>.<table>`` at ``<root>/<database>/<table>/``."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        # Spark treats glob characters literally on write but expands them on read, so tables would appear empty.
        if set(str(self.root)) & set("*?[]{}\\"):
            raise ValueError(
                f"A lake's root must not contain glob characters: {self.root}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession, label: str = "lake") -> Lake:
        """Create an empty lake in the cluster's shared directory."""
        return cls(spark, files.make_unique_path(ensure_shared_dir(spark), label))

    def path(self, *parts: str) -> str:
        return files.join(self.root, *parts)

    def table(self, contract: TableContract) -> Table:
        """Return the table for ``contract``, applying any bucket count recorded in this lake."""
        if bucket_markers := contract.splittable and files.list_children(
            self.spark, self._bucket_note(contract)
        ):
            contract = contract.in_buckets(int(bucket_markers[0].rpartition("/")[2]))
        return Table(self.spark, contract, self.path(*contract.name.split(".")))

    def split_by_region(self, contract: TableContract, num_buckets: int) -> bool:
        """Subpartition a new table into ``num_buckets`` region buckets, so merges rewrite only the affected buckets.

        The layout applies to every job that uses the table. If the table already exists or is already bucketed,
        leave it unchanged and return False.
        """
        if not contract.splittable or num_buckets < 1:
            raise ValueError(
                f"{contract.name} cannot be split into {num_buckets} buckets of regions"
            )
        if self.table(contract).exists() or files.list_children(
            self.spark, self._bucket_note(contract)
        ):
            return False
        files.write_text(
            self.spark, files.join(self._bucket_note(contract), str(num_buckets)), ""
        )
        return True

    def report_path(self, name: str) -> str:
        return self.path("reports", name)

    def write_report(self, name: str, report_df: DataFrame) -> DataFrame:
        """Overwrite a job's report and read it back. A report may have as many rows as there are regions."""
        path = self.report_path(name)
        report_df.write.parquet(path, mode="overwrite")
        _log.info("Wrote the report %s to %s", name, path)
        return self.spark.read.schema(report_df.schema).parquet(path)

    def read_report(self, name: str) -> DataFrame:
        """Read the latest report written under ``name``."""
        return self.spark.read.parquet(self.report_path(name))

    def _bucket_note(self, contract: TableContract) -> str:
        """Return the directory of the marker file whose name is the table's bucket count.

        It is outside the table directory so that it survives a rebuild.
        """
        database, name = contract.name.split(".")
        return self.path(database, "_buckets", name)

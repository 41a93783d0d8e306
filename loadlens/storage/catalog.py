"""Register the lake's tables in the Spark catalog. All are external, so dropping one does not delete its files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit

from loadlens.execution import stage_if
from loadlens.functions.columns import quoted
from loadlens.storage import files
from loadlens.storage.contracts import APPEND_ID, TableContract
from loadlens.storage.lake import Lake


def register_table(lake: Lake, contract: TableContract) -> None:
    """Register the stored table and all its partitions under the contract's name. Idempotent."""
    spark, table = lake.spark, lake.table(contract)
    contract = table.contract
    name = _prepare_external_table_name(lake, *contract.name.split("."))
    # Only open-schema tables can have columns that the contract does not declare.
    schema_df = table.read() if contract.open else table.no_rows()
    append_columns = {APPEND_ID: lit("")} if contract.append_only else {}
    schema_ddl = (
        schema_df.withColumns({**contract.derived_partitions(), **append_columns})
        .schema.toNullable()
        .toDDL()
    )
    partition_columns = [*contract.partition_by, *append_columns]
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_columns)})" if partition_columns else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({schema_ddl}) USING parquet OPTIONS (compression 'snappy')"
        f" {partition_clause} LOCATION {_to_sql_literal(files.qualify_path(spark, table.path))}"
    )
    if partition_columns:
        spark.catalog.recoverPartitions(name)


def partition_spec(contract: TableContract) -> Column:
    """A row's partition as the catalog names it, such as ``date=2026-01-01/horizon_hours=24``."""
    return concat_ws(
        "/", *(concat(lit(f"{name}="), name) for name in contract.partition_by)
    )


def drop_partitions(
    lake: Lake, contract: TableContract, partitions_df: DataFrame
) -> None:
    """Drop the partitions whose values are listed in ``partitions_df`` from the catalog, keeping their files."""
    rows = partitions_df.select(
        *(col(name).cast("string") for name in contract.partition_by)
    ).collect()
    specs = [
        ", ".join(
            f"{name} = {_to_sql_literal(value)}" for name, value in row.asDict().items()
        )
        for row in rows
    ]
    if specs:
        lake.spark.sql(
            f"ALTER TABLE {contract.name} DROP "
            + ", ".join(f"PARTITION ({spec})" for spec in specs)
        )


def save_as_table(lake: Lake, database: str, table: str, df: DataFrame) -> DataFrame:
    """Save ``df`` as a catalog table and read it back. An existing table is kept until ``df`` is materialized."""
    path = _get_qualified_path(lake, database, table)
    with stage_if(files.exists(lake.spark, path), df) as staged_df:
        name = _prepare_external_table_name(lake, database, table)
        staged_df.write.saveAsTable(name, format="parquet", mode="overwrite", path=path)
    return lake.spark.table(name)


def create_view(
    lake: Lake, database: str, view: str, contract: TableContract
) -> DataFrame:
    """Create a view of a table's required columns. It lists files at query time, so it picks up table rebuilds."""
    _create_database(lake, database)
    name = f"{quoted(database)}.{quoted(view)}"
    columns = ", ".join(
        f"CAST({column} AS {data_type}) AS {column}"
        for column, data_type in contract.columns.items()
    )
    not_null_filters = [f"{column} IS NOT NULL" for column in contract.never_null]
    source = quoted(_get_qualified_path(lake, *contract.name.split(".")))
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.{source}"
        f" WHERE {' AND '.join(not_null_filters) or 'TRUE'}"
    )
    return lake.spark.table(name)


def _prepare_external_table_name(lake: Lake, database: str, table: str) -> str:
    """Create the database if needed, drop any existing external table and return the qualified table name.

    Raises if the existing table is not external, because dropping a managed table would delete its data.
    """
    _create_database(lake, database)
    name = f"{quoted(database)}.{quoted(table)}"
    if lake.spark.catalog.tableExists(name):
        if lake.spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{database}.{table} already exists and is not an external table"
            )
        lake.spark.sql(f"DROP TABLE {name}")
    return name


def _create_database(lake: Lake, database: str) -> None:
    # Dropping a database deletes its location, so use an empty directory separate from the table data.
    location = _to_sql_literal(_get_qualified_path(lake, "catalog", database))
    lake.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {location}"
    )


def _get_qualified_path(lake: Lake, *parts: str) -> str:
    return files.qualify_path(lake.spark, lake.path(*parts))


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

"""Catalog job: write layer tables according to their contracts and register them for analysts to query."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadlens.execution import map_concurrently
from loadlens.storage.catalog import register_table
from loadlens.storage.contracts import LAYER_TABLES, TableContract
from loadlens.storage.lake import Lake


def store_and_register(
    lake: Lake, tables: Sequence[tuple[TableContract, DataFrame]]
) -> None:
    """Overwrite and register each contract's table. Nothing is written if any DataFrame is missing a column."""
    conformed = {
        contract.name: (lake.table(contract), contract.conform(df))
        for contract, df in tables
    }

    def overwrite_and_register(name: str) -> None:
        table, df = conformed[name]
        table.overwrite(df)
        register_table(lake, table.contract)

    map_concurrently(lake.spark, overwrite_and_register, conformed)


def register_lake(lake: Lake) -> list[str]:
    """Register the lake's existing layer tables with their current partitions and return the table names."""
    existing_contracts = [
        contract for contract in LAYER_TABLES if lake.table(contract).exists()
    ]
    for contract in existing_contracts:
        register_table(lake, contract)
    return [contract.name for contract in existing_contracts]

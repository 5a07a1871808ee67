"""The three datasets: shop, bank and clinic."""

from __future__ import annotations

from grainline.datasets.bank import BANK
from grainline.datasets.clinic import CLINIC
from grainline.datasets.shop import SHOP
from grainline.model import DatasetSpec, TableSpec

# Dataset order of every multi-dataset report.
DATASETS: dict[str, DatasetSpec] = {"shop": SHOP, "bank": BANK, "clinic": CLINIC}

TABLES: dict[str, TableSpec] = {t.name: t for d in DATASETS.values() for t in d.tables}


def dataset_of(table_name: str) -> str:
    for name, spec in DATASETS.items():
        if table_name in spec.table_names:
            return name
    raise KeyError(table_name)


def all_tables() -> list[TableSpec]:
    return list(TABLES.values())

"""Migrate tables between systems with Spark and validate the results.

This module exports the main jobs and table types; the analyses are in the subpackages.
"""

from tableferry.plans.chunks import migrate_by_ranges
from tableferry.plans.migration import (
    LiveCopy,
    migrate,
    migrate_all,
    migrate_gated,
    migrate_new_rows,
)
from tableferry.plans.reshaping import migrate_converted, migrate_evolving
from tableferry.plans.validation import validate
from tableferry.reports import ReportStore
from tableferry.sources.catalog_table import CatalogTable
from tableferry.sources.connector_table import ConnectorTable
from tableferry.sources.file_table import FileTable, PartitionedTable, VersionedTable
from tableferry.sources.partitioning import KeyRanges, Months, Tiles, Values
from tableferry.sources.table import FrameSource

__all__ = [
    "CatalogTable",
    "ConnectorTable",
    "FileTable",
    "FrameSource",
    "KeyRanges",
    "LiveCopy",
    "Months",
    "PartitionedTable",
    "ReportStore",
    "Tiles",
    "Values",
    "VersionedTable",
    "migrate",
    "migrate_all",
    "migrate_by_ranges",
    "migrate_converted",
    "migrate_evolving",
    "migrate_gated",
    "migrate_new_rows",
    "validate",
]

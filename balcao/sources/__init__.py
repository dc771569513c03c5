"""Readers and writers: source tables, CSV files, the paged users API and table sinks."""

from balcao.sources.csv import read_csv
from balcao.sources.paged_api import read_paged
from balcao.sources.payment_csv import ingest_payment_csv, list_files
from balcao.sources.sinks import append_jdbc, replace_partitions, replace_table, write_dated_csv
from balcao.sources.tables import (
    PAYMENT_FILES,
    PAYMENT_ROWS,
    SALE_RECORDS,
    STATE_TARGETS,
    USER_PAGES,
    read_table,
)

__all__ = [
    "PAYMENT_FILES",
    "PAYMENT_ROWS",
    "SALE_RECORDS",
    "STATE_TARGETS",
    "USER_PAGES",
    "append_jdbc",
    "ingest_payment_csv",
    "list_files",
    "read_csv",
    "read_paged",
    "read_table",
    "replace_partitions",
    "replace_table",
    "write_dated_csv",
]

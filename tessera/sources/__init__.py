"""Readers for the jobs' inputs and the typed-table sink."""

from tessera.sources.tables import read_table, write_table
from tessera.sources.text import csv_delimited, csv_infer, csv_typed, read_typed_csv

__all__ = ["csv_delimited", "csv_infer", "csv_typed", "read_table", "read_typed_csv", "write_table"]

"""Readers for the raw inputs and the warehouse layers."""

from strata.sources.files import (
    code_dictionary,
    read_layer,
    read_parquet,
    read_table,
    read_zone_csv,
)

__all__ = ["code_dictionary", "read_layer", "read_parquet", "read_table", "read_zone_csv"]

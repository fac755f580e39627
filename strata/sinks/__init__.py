"""Writers for the warehouse layers."""

from strata.sinks.parquet import assert_disjoint, write_table

__all__ = ["assert_disjoint", "write_table"]

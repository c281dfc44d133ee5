"""cnpjflow: Spark jobs that turn the Brazilian company registry into clean tables and lead lists.

The registry is published monthly as three positional, all-string datasets (companies,
establishments and partners).  This package loads them, keeps monthly snapshots, builds the
table of active prospects, exports lead segments, validates and standardises registry values
with built-in Spark expressions, and runs release-over-release, profiling, graph and streaming
jobs over the same tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

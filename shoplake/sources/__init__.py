"""Reading the raw sources and storing layer tables."""

from shoplake.sources.readers import read_source, read_sources_validated, source_path
from shoplake.sources.tables import Warehouse, resolve_namespace

__all__ = ["Warehouse", "read_source", "read_sources_validated", "resolve_namespace", "source_path"]

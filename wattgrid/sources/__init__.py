"""Table sources and sinks addressed by key."""

from wattgrid.sources import keys
from wattgrid.sources.folder import folder_sources, read_source, warehouse
from wattgrid.sources.schemas import SchemaError, conform
from wattgrid.sources.store import TableStore

__all__ = ["SchemaError", "TableStore", "conform", "folder_sources", "keys", "read_source",
           "warehouse"]

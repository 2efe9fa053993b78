"""Readers and writers: raw tables, drifting CSV files, JSON documents and layer tables."""
from touchline.sources.layers import publish, read_layer, warehouse_root, write_layer
from touchline.sources.provenance import build_timestamp, with_provenance
from touchline.sources.raw import read_table

__all__ = [
    "build_timestamp", "publish", "read_layer",
    "read_table", "warehouse_root", "with_provenance", "write_layer",
]

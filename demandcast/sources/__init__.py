"""Declared schemas, readers and sinks for the forecast's tables."""

from demandcast.sources.schemas import RAW_SCHEMAS, TYPED_SALES_SCHEMA, FORECAST_SCHEMA
from demandcast.sources.tables import read_table, read_csv_table, Inputs, load_inputs

__all__ = [
    "RAW_SCHEMAS", "TYPED_SALES_SCHEMA", "FORECAST_SCHEMA",
    "read_table", "read_csv_table", "Inputs", "load_inputs",
    
]

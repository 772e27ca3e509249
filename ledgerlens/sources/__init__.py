"""Sources: declared schemas, table loading with schema checks, CSV export reading."""

from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.sources.tables import SchemaMismatch, Tables, check_schema, load_table, read_csv

__all__ = ["SCHEMAS", "SchemaMismatch", "Tables", "check_schema", "load_table", "read_csv"]

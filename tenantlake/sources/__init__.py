"""Reading and writing platform tables."""

from tenantlake.sources.schemas import PLATFORM_TABLES, SCHEMAS
from tenantlake.sources.tables import Tables, read_table

__all__ = ["PLATFORM_TABLES", "SCHEMAS", "Tables", "read_table"]

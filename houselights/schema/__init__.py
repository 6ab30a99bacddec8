"""The data model: column domains, table specifications, and table and feed schemas."""

from houselights.schema.feeds import FEED_SCHEMAS
from houselights.schema.spec import Field, ForeignKey, Key, TableSpec, load_order
from houselights.schema.tables import TABLES, TODAY

__all__ = [
    "FEED_SCHEMAS",
    "TABLES",
    "TODAY",
    "Field",
    "ForeignKey",
    "Key",
    "TableSpec",
    "load_order",
]

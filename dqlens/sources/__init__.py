"""Reading and storing tables: seeds, raw exports, stored marts and the check history."""

from dqlens.sources.history import append_new_rows, read_history, result_log_append
from dqlens.sources.tables import (
    SHOP_SCHEMAS,
    SchemaMismatch,
    load_seed_csv,
    publish_view,
    read_table,
    require_schema,
    storage_root,
    store_table,
    table_scan,
)

__all__ = [
    "SHOP_SCHEMAS",
    "SchemaMismatch",
    "append_new_rows",
    "load_seed_csv",
    "publish_view",
    "read_history",
    "read_table",
    "result_log_append",
    "require_schema",
    "storage_root",
    "store_table",
    "table_scan",
]

"""Sources and sinks: declared-schema table readers, CSV layouts, SQL text, saved datasets."""

from groveprep.sources.files import (
    SPLITS,
    dataset_paths,
    read_csv,
    read_csv_layouts,
    read_dataset,
    read_fitted,
    write_csv,
    write_dataset,
)
from groveprep.sources.published import publish, published
from groveprep.sources.sql import sql_source
from groveprep.sources.tables import PROBE_CHANNELS, SCHEMAS, read_table, read_tables, table_path

__all__ = [
    "PROBE_CHANNELS", "SCHEMAS", "SPLITS", "dataset_paths", "publish", "published", "read_csv", "read_csv_layouts",
    "read_dataset", "read_fitted", "read_table", "read_tables", "sql_source", "table_path",
    "write_csv", "write_dataset",
]

"""Readers and writers for the tables the library works on."""

from seriesqc.sources.tables import (
    EXPORT_SCHEMA,
    PARAMETER_CODES_SCHEMA,
    REGISTER_SCHEMA,
    REQUESTS_SCHEMA,
    read_export,
    read_export_csv,
    read_parameter_codes,
    read_register,
    read_requests,
    read_upload_table,
    table_path,
)

__all__ = [
    "EXPORT_SCHEMA",
    "PARAMETER_CODES_SCHEMA",
    "REGISTER_SCHEMA",
    "REQUESTS_SCHEMA",
    "read_export",
    "read_export_csv",
    "read_parameter_codes",
    "read_register",
    "read_requests",
    "read_upload_table",
    "table_path",
]

"""Named jobs: each reads the tables it needs from a data folder and returns a DataFrame.

A data folder holds one Parquet table per name (``obs_export.parquet``,
``station_geography.parquet``, ``report_requests.parquet``,
``obs_upload.parquet``, ``parameter_codes.parquet``).  Jobs whose purpose is a
file (exports, bundles, quarantine) also write it and return what they wrote.
"""

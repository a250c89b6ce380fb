"""End-to-end jobs: read the feeds from a folder, run operators, write tables.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame, where
``data_dir`` holds one Parquet file per feed (``cricket_matches``,
``deliveries``, ``commentary_pages``, ``points_requests``). Jobs that must
store a table write it under the session's storage root (see
``crease.session.storage_root``) and return the stored table read back.
"""

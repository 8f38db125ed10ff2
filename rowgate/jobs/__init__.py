"""Ready-to-run jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds one Parquet table per name (``invoice_lines.parquet``,
``landing_files.parquet``, ...).  Jobs that write files use fresh folders
below the session's shared checkpoint folder.
"""

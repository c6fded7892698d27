"""Ready-to-run jobs over a folder of Parquet tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame;
the folder holds one ``<table>.parquet`` per table.
"""

"""Whole jobs over a folder of Parquet tables.

Each public function takes ``(spark, data_dir)`` (plus optional settings)
and returns a DataFrame; ``data_dir`` holds one ``<table>.parquet`` per
table.
"""

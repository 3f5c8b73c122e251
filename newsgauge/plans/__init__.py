"""Whole jobs over a folder of tables, one function (spark, tables_dir) each."""

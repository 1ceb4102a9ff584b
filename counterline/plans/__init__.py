"""Runnable jobs taking (spark, folder_of_tables, **parameters)."""

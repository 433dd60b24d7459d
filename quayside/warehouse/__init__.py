"""Parquet tables that support atomic commits and persist across sessions.

Plain Parquet tables cannot be updated, and a failed ``INSERT OVERWRITE`` leaves them empty. Loads
therefore never modify live files. Each load writes new folders and then commits the table's next
*snapshot*: a small metadata file, stored with the data, that lists the columns and folders.

The Spark catalog only mirrors this metadata. Each table is exposed as a view over its current
*generation*, an external table with one partition per folder, and readers simply query the view.
"""

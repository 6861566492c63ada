"""Ready-to-run queries over a dataset folder.

Each function takes a SparkSession and the folder holding the dataset's
Parquet tables and returns a DataFrame; nothing is collected.  They are the
public entry points a scheduler or notebook calls.
"""

"""Runnable jobs. Each takes a SparkSession and a data folder, and returns its result as a DataFrame.

Jobs that write tables also take an `output` folder. Reusing a folder resumes or updates its contents;
if none is given, a new folder is created under the shared checkpoint folder.

Each job module has a companion `*_sql` module with equivalent DuckDB queries, wherever the results can be
expressed in SQL. The tests compare the two implementations.
"""

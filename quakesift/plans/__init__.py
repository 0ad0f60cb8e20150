"""Batch jobs for the building damage study.

Every job takes a SparkSession and the input data directory and returns a DataFrame. Jobs that write tables or
models also take an output directory. Each module's ``*_sql`` counterpart defines the expected results in DuckDB SQL,
and the tests compare the two.
"""

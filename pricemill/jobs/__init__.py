"""Batch jobs that read and write a warehouse.

Each job can run independently, exchanges data only through files and tables, and is safe to rerun. Errors are
raised; data quality issues are logged as warnings.
"""

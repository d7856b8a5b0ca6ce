"""Multi-tenant payroll processing on Spark DataFrames.

Gross-to-net pay, reports, change-feed processing with cascading deletes,
derived attendance and audit rows, integrity checks and duplicate removal,
all written as DataFrame plans that run for every tenant in one job.
"""

"""Intermediate outputs of the three main jobs, for debugging where rows are dropped or modified.

Each function takes a SparkSession and a data directory and returns a flattened DataFrame. Steps run on
full tables, without upstream term sampling, so they cover every row a job could encounter.
"""

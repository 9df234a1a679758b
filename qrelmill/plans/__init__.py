"""The batch jobs: collecting candidates, gathering judgments, and loading and merging tables.

A job takes DataFrames and explicit outputs. Beside it stands a function of a session and a data
folder, which runs the job on that folder's tables into scratch outputs and returns what was written.
"""

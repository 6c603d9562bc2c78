"""Batch jobs and reports, organized by subject.

Each module contains DataFrame transformations and the jobs that apply them to the tables in a
data directory.
"""

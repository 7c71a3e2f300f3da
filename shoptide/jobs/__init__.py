"""Batch jobs with side effects: they validate inputs, write tables and print reports."""

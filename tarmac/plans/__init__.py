"""Batch jobs; each registered job is a function of (spark, tables folder) returning a DataFrame."""

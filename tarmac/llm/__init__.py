"""Preparing text corpora for language-model training, as Spark jobs.

One module per operator; each takes and returns DataFrames and keeps its own
settings as keyword arguments.  ``queries`` applies the operators with their
production settings to a folder of tables.
"""

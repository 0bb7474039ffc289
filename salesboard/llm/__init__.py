"""Operators that prepare text corpora for language-model training.

The operators take and return DataFrames and keep their input's rows and
columns unless they say otherwise. ``queries`` applies each of them to the
corpus tables.
"""

"""Training-data preparation: language, duplicates, mixing, packing, extraction, search and scoring.

Each module holds one operator, which takes and returns DataFrames, and the
job that applies it to a folder of tables.  Nothing outside this package
imports it.
"""

"""Whole jobs: each reads the tables it needs from a folder and returns a DataFrame.

Every job function takes ``(spark, tables_dir)``.  Jobs that store results
write into a fresh folder under the session's shared checkpoint folder and
return what they stored, read back.
"""

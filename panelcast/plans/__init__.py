"""Jobs: each reads a folder of feeds and returns a DataFrame.

A job function takes ``(spark, data_dir)``; everything else is a parameter
with the project's default.
"""

"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function from DataFrames to a DataFrame, and a
``<name>_report(spark, folder)`` function that applies it to the corpus tables
(``documents``, ``pages``, ``benchmark``, ``labels``) of a folder.
"""

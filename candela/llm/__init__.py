"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to DataFrames with
its parameters, and a ``*_job(spark, data_dir)`` that applies it to a folder of
tables. ``corpus_pipeline.py`` at the top of the repository chains five of them.
"""

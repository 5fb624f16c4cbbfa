"""Preparing text corpora for language models: screening, deduplication, tokenising.

Each module holds one operator: a function from DataFrame to DataFrame with its
parameters as arguments, and a query function ``(spark, data_dir)`` that applies
it to a corpus table. ``corpus_pipeline.py`` at the repository's top chains five
of them. Nothing else in the library imports this package.
"""

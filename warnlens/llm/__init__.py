"""Operators for preparing language-model training text: scoring, tokenising, deduplication, cleaning, sharding.

Each module holds one operator with its own general interface, and a job
``(spark, data_dir) -> DataFrame`` that applies it to the whole table.
Nothing else in the library imports this package.
"""

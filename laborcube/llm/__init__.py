"""Operators for preparing large text corpora: sharding, deduplication, personal data,
nearest neighbours, quality and toxicity scores, tokenisation and packing.

``queries`` has one function of ``(spark, folder)`` per job over a folder of tables; the other
modules hold the operators, which take DataFrames and parameters.
"""

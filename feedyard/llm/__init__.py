"""Preparation of training corpora: filtering, de-duplication, mixing, search, extraction, sharding.

Every module holds one operator with its own general interface on DataFrames, and a job
`(spark, folder) -> DataFrame` that applies it to the folder's whole table.
"""

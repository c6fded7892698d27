"""Corpus preparation for language-model training: filtering, linking, mixing, sharding and formatting.

Each module holds one operator over DataFrames; ``queries`` applies them to a folder of tables.
Nothing else in the library depends on this package.
"""

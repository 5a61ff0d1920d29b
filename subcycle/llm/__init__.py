"""Preparing web text for language-model training: archives, filters, deduplication, mixing and sharding.

Each module holds one operator that takes and returns DataFrames; `queries` applies them to the document and
page tables.
"""

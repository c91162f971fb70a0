"""Preparation of training text: scoring, cleaning, deduplicating, mixing, formatting, encoding and sharding documents.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to the stored tables.
"""

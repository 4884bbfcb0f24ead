"""Preparation of language-model training text: filters, deduplication, packing, search.

Each module is one operator over plain DataFrames; ``queries`` applies them to
whole tables of a folder.
"""

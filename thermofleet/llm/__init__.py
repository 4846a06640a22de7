"""Operators for preparing text corpora: extraction, filtering, de-duplication, tokens, placement.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies them to
stored tables with production parameters. Nothing outside this subpackage imports it.
"""

"""Text preprocessing for LLM training: filtering, deduplication, mixing, packing and encoding.

Operators take DataFrames and read only the columns listed in their docstrings, so other columns may
have any name. Nothing else in the library depends on this package.
"""

"""Reports on the trades in the warehouse.

Rows are not deduplicated, strings are compared exactly, and currencies are never mixed.
"""

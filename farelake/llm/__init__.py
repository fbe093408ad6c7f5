"""Operators that prepare text corpora for model training, each over whole Spark tables.

Nothing outside this package depends on it. `jobs` holds one function per query, the other
modules one operator each.
"""

"""Text corpus preparation for language-model training: filtering, deduplication, scans, tokenization and archives.

The operators are functions on DataFrames. `queries` applies each one to the tables in a data directory. Nothing
else in the library depends on this package.
"""

"""Text corpus preparation for language-model training: filtering, deduplication, mixing and tokenisation.

This subpackage uses the library's shared helpers, but nothing else in the library depends on it.
"""

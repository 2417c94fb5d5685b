"""Preparing text corpora for language-model training.

Each module is one operation on a table of documents.  Nothing else in the
library depends on this subpackage.
"""

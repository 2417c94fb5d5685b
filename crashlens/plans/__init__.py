"""Batch questions over the crash tables, each a lazy DataFrame plan."""

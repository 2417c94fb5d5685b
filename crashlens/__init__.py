"""crashlens: road-collision analytics on Spark DataFrames.

The library reads the crash-records extracts (crash reports, units, persons,
charges, damaged property, licence endorsements and restrictions), answers the
standard set of crash questions and a family of profiles, rollups, estimates,
models and streaming jobs built on the same tables.  Every function builds a
lazy DataFrame plan; nothing is collected to the driver.

Layout:

- ``crashlens.sources``   reading and writing the extracts (Parquet, CSV) and
                          the shared working folder of a session
- ``crashlens.functions`` label lists and Column predicates
- ``crashlens.operators`` reusable relational building blocks
- ``crashlens.plans``     the analyses and other batch questions
- ``crashlens.streaming`` Structured Streaming versions of the running answers
- ``crashlens.jobs``      one entry point per query, taking (spark, tables_dir)
"""

__all__ = ["jobs"]

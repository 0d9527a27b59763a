"""Text-quality profiling, cleaning and exploration of post corpora on Spark.

Subpackages:

- ``functions``: Column expressions (lengths, flags, normalisation, dates).
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``sources``: table schemas, readers and writers.
- ``plans``: jobs over stored tables, each taking ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming jobs over arriving posts.
"""

"""herdline: collar motion data to per-second behaviour timelines, on Spark.

Raw neck-collar readings (accelerometer, optional magnetometer) and per-second
behaviour labels arrive as text cells. The jobs in this package parse and clean
them, summarise each second into motion features, pair sensor files with label
files, train and evaluate a class-balanced random forest, and
score uploaded field files into behaviour timelines, in batch, incrementally
or as a stream.

Layout:

- ``functions``: column expressions (number parsing, file-name parsing, magnitudes).
- ``sources``: table readers, the raw CSV folder reader and the writers.
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: whole jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the field jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

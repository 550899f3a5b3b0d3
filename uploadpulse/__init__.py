"""Upload monitoring for a marketplace, built on Spark DataFrames.

Sellers upload items; every try is one event. The package decodes and
deduplicates those events, derives each item's outcome and latency, keeps
mergeable monthly and daily statistics per seller, computes health gauges and
evaluates alert rules on them, in batch and from Structured Streaming.

Subpackages:

* ``functions`` -- column expressions (time buckets, segments, measures).
* ``sources`` -- table layout, message decoding and encoding, stream readers.
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans`` -- whole queries over a folder of tables.
* ``streaming`` -- micro-batch jobs that keep the derived tables current.
"""

__version__ = "0.1.0"

"""plover: batch and streaming jobs for salary uploads, social posts and quote bars on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``plover.operators``), column
expressions (``plover.functions``), readers and writers (``plover.sources``, ``plover.sinks``),
end-to-end batch jobs (``plover.plans``) and Structured Streaming jobs (``plover.streaming``).
"""

__version__ = "0.1.0"

"""ownerlens: company ownership screening as Spark jobs.

Ingests company lists, normalises German commercial-register numbers, extracts and
classifies shareholders from decoded filings, scores each extraction, and reports the
companies owned by at most two natural persons and no legal entity. Every operator is a
DataFrame transformation; jobs persist state as Parquet snapshots, and streaming jobs use
Structured Streaming with checkpoints.
"""

__version__ = "0.1.0"

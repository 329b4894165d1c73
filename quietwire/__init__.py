"""quietwire: chat moderation over tables and streams, built on Spark.

The service this library models receives chat messages as keyed JSON records,
keeps two changing rule tables (who blocks whom, and which terms are
forbidden), drops every message whose receiver has blocked its sender, masks
forbidden terms in the rest and writes the result.  Every job here is a
DataFrame plan: batch jobs over the whole logs, Structured Streaming jobs over
the live logs, and reports built from the same pieces.

Layout:

- ``sources``: explicit-schema readers and writers for the three logs.
- ``functions``: column expressions (block keys, ASCII case folding, UTF-16
  lengths, literal regex patterns).
- ``operators``: DataFrame-to-DataFrame building blocks (decode, rule
  snapshots, blocking, masking, intervals, graphs, sketches).
- ``plans``: the jobs, composed from operators; each ``name(spark, data_dir)``
  function returns the result of one job as a DataFrame.
- ``streaming``: the Structured Streaming jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

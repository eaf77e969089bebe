"""keyflux: keyed event logs and the tables they imply, as Spark DataFrame jobs.

A log is a DataFrame ``(seq BIGINT, ts TIMESTAMP, key STRING, value STRING)`` in
which ``seq`` is the record's position.  The package turns such logs into
running counts, latest-value tables, membership counts that retract, changelogs
in a binary counts-topic format, and enrichment joins against a table that
changes over time.  Every operator is a plain function from DataFrame to
DataFrame, so the same code serves batch replays and, under ``keyflux.streaming``,
checkpointed Structured Streaming jobs.

Sub-packages:

* ``keyflux.functions`` -- column expressions (parsing, case folding, wire
  encoding, report formatting).
* ``keyflux.sources``   -- declared schemas, readers and writers for logs,
  text files and the counts topic.
* ``keyflux.operators`` -- record, table, ordering and join operators.
* ``keyflux.plans``     -- the end-to-end jobs composed from the operators.
* ``keyflux.streaming`` -- the live forms of those jobs.
"""

__version__ = "0.1.0"

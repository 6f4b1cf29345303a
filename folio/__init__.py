"""folio: a Spark-native engine that curates preprint metadata.

It decodes Atom feed responses, normalizes and validates paper records, gates and
scores them with explainable keyword rules, keeps an upserted paper table with a
log of ingest runs, matches papers to topics and answers lookup, search, paging
and statistics queries. Every operator is a function from DataFrames to a lazy
DataFrame; streaming jobs wrap the same functions in Structured Streaming.
"""

__version__ = "0.1.0"

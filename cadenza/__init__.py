"""cadenza: Spark jobs for a music store, its catalogue and fetched band documents.

Every job is a plain function over DataFrames, built from Spark's own
expressions so that Catalyst can prune, push down and plan it.

Layout:
  sources/    reading tables and JSON documents, writing results
  functions/  column expressions (text, durations, media, randomness)
  operators/  general DataFrame operators (filters, ranking, keys, edits,
              sampling, quality checks, nested documents)
  plans/      the store, catalogue, document and feed jobs, each taking
              (spark, base_dir, ...) and reading the tables under base_dir
  streaming/  Structured Streaming versions of the counters and the feed
"""

__version__ = "0.1.0"

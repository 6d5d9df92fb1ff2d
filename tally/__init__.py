"""tally: review-sentiment classification, TPC-H reporting and query-timing
analytics, written as Spark DataFrame jobs.

Subpackages:

- ``tally.sources``: table readers with declared schemas, model and timing-log
  files, semi-structured review values, stored tables.
- ``tally.functions``: column expressions (tokenizers, feed message parsing).
- ``tally.operators``: DataFrame-to-DataFrame building blocks (corpus, Naive
  Bayes, table functions, history analytics, review checks).
- ``tally.plans``: whole jobs that read a folder of tables and return or store
  their results.
- ``tally.streaming``: Structured Streaming jobs over the review feed and the
  query history.
"""

__version__ = "0.1.0"

"""wordmill: text analytics and classical machine learning as Spark DataFrame jobs.

The package is organised by role:

* ``wordmill.sources``   parse raw line tables (points, sparse vectors, LIBSVM, delimited
  samples, XML export files) into typed rows, setting malformed lines aside.
* ``wordmill.functions`` column expressions: the space split rule, word tokens, legacy
  MurmurHash3 buckets, tolerant number casts, vector builders.
* ``wordmill.operators`` table operators: word counts, skew-safe top-k per group, dense
  numbering without a single-partition window, hash splits, sketches, text sinks.
* ``wordmill.ml``        ``pyspark.ml`` stages: token count, legacy hashing, a string
  indexer, Bernoulli naive Bayes, k-means helpers, logistic regression helpers.
* ``wordmill.plans``     the end-to-end jobs, each a function of ``(spark, data_dir)``.
* ``wordmill.streaming`` Structured Streaming versions of the word count, page record cut
  and message feature jobs, with checkpointed, exactly-once output.
"""

__version__ = "0.1.0"

"""Warning-signal comment analytics on Spark.

Credit analysts write short free-text warning-signal comments about borrowers.
This package turns the comment log into validated comments, grade migration,
lexicon sentiment, text features, topics (frozen bundles and training), and
per-topic migration analysis, in batch and as Structured Streaming jobs.

Layout:
    sources/    readers and writers: table schemas, the comment log, the
                embedding cache, frozen topic bundles, CSV export
    functions/  column expressions (text cleaning, grades, rounding, vectors)
    operators/  DataFrame-to-DataFrame transformations (sentiment, vocabulary,
                keywords, topic assignment, clustering, migration aggregates)
    plans/      jobs that read the tables of a data folder and return results
    streaming/  streaming scorer, de-duplication and windowed monitor
"""

__version__ = "0.1.0"

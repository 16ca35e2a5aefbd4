"""cadenza: catalog preparation, title search and similar-track playlists on Spark.

The package is a set of plain ``DataFrame -> DataFrame`` functions. The caller owns the
``SparkSession``; nothing here collects catalog rows to the driver or runs Python per row.

Layout:

- ``cadenza.spec``       column roles of a raw track catalog
- ``cadenza.functions``  column expressions: number parsing, tokens, LIKE patterns, cosine, time buckets
- ``cadenza.sources``    reading raw tables and writing prepared ones
- ``cadenza.operators``  cleaning, features, search, similarity, request log and change feed steps
- ``cadenza.plans``      whole jobs that read tables and return results
- ``cadenza.streaming``  the same jobs on Structured Streaming
"""

"""hashtally: hashtag analytics over short-message posts, built on Spark DataFrames.

The package checks and loads CSV exports into day-partitioned Parquet tables, extracts
hashtags from both the post text and the tag-list column, counts them, and produces
rankings, share reports, time series, author views, data-quality reports, graph
analytics and search-index exports.  Every job is a Spark plan: Python only builds it.
"""

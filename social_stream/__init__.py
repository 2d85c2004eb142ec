"""Analytics over a social network's post, comment and like streams, built on Spark.

The package resolves reply threads to their root posts, reports lifetime comment, reply and
engagement statistics for recently active posts, recommends friends from shared forums and mutual
friendships, and flags authors of posts whose vocabulary is far from every cluster. Every analysis
is a function from DataFrames to DataFrames, in batch and in Structured Streaming.

Layout:

- ``functions``: column expressions (parsing, tokenising, tick arithmetic, distances).
- ``sources``: readers and writers for tables, topics and pipe-delimited event files.
- ``operators``: reusable DataFrame-to-DataFrame steps (linking, activity, graph, clustering).
- ``plans``: the end-to-end jobs, each taking ``(spark, root)`` where ``root`` holds the tables.
- ``streaming``: the streaming forms of the jobs, with checkpointed state.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

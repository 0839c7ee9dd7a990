"""starloom: a football-feed warehouse built on Apache Spark.

Nested JSON feeds (standings, teams, club info, player details and top
scorers) land as one row per fetched document. starloom flattens them into
bronze tables, cleans and stamps them into silver tables, and maintains a
gold star schema with Type 1 and Type 2 dimensions and surrogate-keyed facts.
On top of that sit analytic, data-quality and streaming jobs over the same
feeds.

Subpackages:

- ``sources``: declared feed schemas, feed readers and table sinks.
- ``functions``: column expressions (text cleaning, date parsing, hashing).
- ``operators``: reusable DataFrame operators (flattening, deduplication,
  slowly changing dimensions, surrogate keys, fact joins, run detection,
  connected components).
- ``plans``: the warehouse jobs and analytic queries composed from them.
- ``streaming``: Structured Streaming versions of the landing-zone jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

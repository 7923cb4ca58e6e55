"""textpulse: text and social-feed analytics as Spark DataFrame jobs.

Subpackages:

- ``functions``: column expressions (patterns, JSON payload checks).
- ``operators``: DataFrame -> DataFrame building blocks (parsing, tokens,
  lexicon lookups, windows, word counts, graphs, sketches).
- ``sources``: tables, topics and text files in and out.
- ``plans``: end-to-end jobs over a folder of input tables.
- ``streaming``: the same jobs as restartable Structured Streaming queries.
"""

__version__ = "0.1.0"

"""meridian: applied data-science workflows as Spark DataFrame jobs.

Subpackages:

* ``sources``   typed readers and writers (Parquet tables, delimited text, JSON lines, corpora)
* ``functions`` column expressions shared by many jobs (key hashing, text patterns)
* ``operators`` reusable ``DataFrame -> DataFrame`` building blocks (statistics, ranking,
  pair co-occurrence, graphs, evaluation, models)
* ``plans``     the end-to-end jobs of each domain, one function per named query
* ``streaming`` Structured Streaming jobs for live feeds and rating updates
"""

__version__ = "0.1.0"

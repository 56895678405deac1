"""Fill-in-the-blank phrase analytics on Spark.

Given a phrase with one blank, such as ``different ___ them``, the engine
answers which words fit the blank, how often each completed phrase occurs in a
book corpus, and which example sentences from a web crawl show it in use.

The package is a set of DataFrame-to-DataFrame functions grouped as:

* ``functions``  - column expressions shared by every job (tokens, salts, ...)
* ``sources``    - readers and writers for raw tables, text exports and stores
* ``operators``  - the relational steps: counting, indexing, joining, scoring,
                   lookup, layout and sketches
* ``plans``      - end-to-end batch jobs that chain operators and save outputs
* ``streaming``  - Structured Streaming versions of the ingest and lookup jobs
* ``queries``    - one function per named report or job, taking
                   ``(spark, data_dir)``
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

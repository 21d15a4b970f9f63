"""regiograph: regional case reports and the air network between regions, on Spark.

The package turns daily county report files, county and airport master files and
quarterly air-route traffic files into keyed report tables, monitoring reports, a
county-airport graph, per-capita curve comparisons and county communities.

Layout:

* ``functions``  - scalar Column builders (distances, per-capita values, strict dates).
* ``sources``    - file, JSON, text, binary and access-log readers and writers.
* ``operators``  - DataFrame -> DataFrame operators (reports, proximity, routes,
  links, peers, graph inspection, communities, keyed tables).
* ``streaming``  - the report log (offsets, tail, lag) and the Structured Streaming
  jobs that ingest files and keep tables current.
* ``plans``      - jobs that bind the operators to the four input tables found in a
  data folder; each takes ``(spark, data_dir)`` and returns a DataFrame.

Operators that prepare text for language models stand apart in ``llm``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

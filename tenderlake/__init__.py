"""Public-procurement analytics on Spark.

Subpackages:

- ``functions``: export column names and types, and the parsing rules that
  turn export text into typed values;
- ``operators``: typing and curation, generic relational building blocks
  (totals, rankings, top groups) and iterative graph algorithms;
- ``sources``: reading tables, the country list, archives, the raw lake and
  the curated snapshot, and publishing report tables;
- ``plans``: the jobs: published reports, spend, market, quality, download
  log, network, approximate and learned analyses, ingest and refresh;
- ``streaming``: continuous versions of curation and reports.
"""

__version__ = "0.1.0"

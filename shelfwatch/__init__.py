"""shelfwatch: a Spark warehouse for daily snapshots of a marketplace product catalog.

It lands crawled listing pages as raw daily files, cleans them into a typed
staging layer, maintains a star schema of six dimensions and a periodic
snapshot fact, estimates daily units sold and revenue from cumulative sales
counters, reports on them, and checks data quality and crawl coverage.
"""

__version__ = "0.1.0"

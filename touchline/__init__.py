"""touchline: marketing attribution on Spark.

Turns landed web-visit exports, ad spend reports, ad creative snapshots,
account and payment documents into a visit mart that says which channel,
campaign and ad earned each registration and payment, and what it cost.

Layout:

* ``sources``    -- declared schemas and readers for landed tables and files
* ``functions``  -- reusable column expressions and the skew-safe journey scan
* ``operators``  -- domain operators, each a DataFrame -> DataFrame function
* ``plans``      -- compositions: the visit mart build, batch jobs, nightly refresh
* ``streaming``  -- Structured Streaming variants of the landing jobs
"""

from touchline.config import Settings

__all__ = ["Settings"]

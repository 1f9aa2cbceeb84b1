"""martworks: batch and streaming analytics jobs on Spark.

Turns raw shop tables and fetched catalog documents into a dimensional
warehouse, flat tables and ranked reports.  Every job is a composition of
DataFrame operations that Catalyst plans; the few helpers that need real
design (dense keys, point-in-time lookup, zipped unnest, keyed draws) live in
``martworks.operators`` and ``martworks.functions``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

"""Stillroom keeps a catalog of flavor concentrates and their vendors in sync with its sources.

It reads paginated JSON feeds and vendors' product sheets, validates them, merges them into the
catalog and reports on the result, all as Spark jobs.
"""

__version__ = "0.1.0"

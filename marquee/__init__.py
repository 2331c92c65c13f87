"""marquee: Spark-native analytics for listings of upcoming live events.

The package reads landed pages of a paged listings feed, validates and flattens
the nested events into a typed 21-column listings table, archives each refresh
as a snapshot, replaces whole regions of the listings table, and computes the
summary marts and reports built on top of it. Every operator is a plain
DataFrame -> DataFrame function; reading and writing is confined to
``marquee.sources`` and ``marquee.plans``.
"""

__all__ = ["schema", "session"]

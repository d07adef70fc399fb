"""gridlake: Spark jobs for regional electricity time series.

The package lands hourly generation and demand series, loads them into layered
tables with file lineage, data-quality rules and an audit log, and measures
where rooftop solar pushes daytime grid demand low, relating it to postcode
solar capacity and weather through grid-cell interpolation.

Every transform is a DataFrame -> DataFrame function built from Spark's own
operators; I/O happens only at the edges (``sources``, ``plans``,
``streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

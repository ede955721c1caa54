"""graphtables: analytics on directed property graphs held as Spark DataFrames.

A graph is a vertex table and an edge table (:class:`graphtables.graph.Graph`).  Operators
filter, transform and join them, compute degrees and neighbourhood aggregates, and run
iterative programs (PageRank, shortest and longest paths, components) as distributed
DataFrame jobs that Catalyst plans.
"""

from .graph import Graph

__all__ = ["Graph"]

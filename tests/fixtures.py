"""Small graphs written out in the tests, with expected values worked out by hand."""

FOLLOWER_VERTICES = [(1, "Alice", 28), (2, "Bob", 27), (3, "Charlie", 65), (4, "David", 42), (5, "Ed", 55),
                     (6, "Fran", 50)]
FOLLOWER_EDGES = [(2, 1, 7), (2, 4, 2), (3, 2, 4), (3, 6, 3), (4, 1, 1), (5, 2, 2), (5, 3, 8), (5, 6, 3)]

# Edge-list lines "src dst" of a small multigraph with a repeated edge and a triple self-loop.
EDGE_LIST_LINES = ["1 2", "2 2", "3 2", "4 2", "3 1", "2 2", "3 1", "2 2", "1 4"]
NAME_LINES = ["1,Mike", "2,Nancy", "3,Selina", "4,Tom"]


def follower_graph(spark):
    from graphtables.graph import Graph

    v = spark.createDataFrame(FOLLOWER_VERTICES, "id bigint, name string, age int")
    e = spark.createDataFrame(FOLLOWER_EDGES, "src bigint, dst bigint, weight int")
    return Graph.from_tables(v, e)


def lines_frame(spark, lines, file_name="f.txt"):
    rows = [(file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")

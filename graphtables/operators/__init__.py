"""Graph operators built from DataFrame joins, aggregations and iterative rounds."""

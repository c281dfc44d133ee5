"""DataFrame operators: joins, prospects, leads, release history, profiling, graphs and more."""

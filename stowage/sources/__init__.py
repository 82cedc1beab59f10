"""Read tables, views, query results and external files as DataFrames."""

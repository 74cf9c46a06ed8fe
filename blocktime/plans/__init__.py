"""Jobs and queries, organized by subject area.

Most modules contain transformations, which take DataFrames and parameters, and entry points, which take
`(spark, data_dir)` and apply a transformation to the tables in a data directory. A `.sql` file next to a module
contains the reference DuckDB SQL for the query of the same name.
"""

"""Column expressions. None triggers a Spark job, so they also work on streaming DataFrames."""

"""Column expressions that use only built-in Spark functions, so none of them starts a Python worker."""

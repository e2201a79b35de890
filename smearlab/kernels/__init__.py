"""NumPy helpers that run inside Spark tasks on the rows of a partition."""

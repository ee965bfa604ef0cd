"""Model kernels (NumPy, run on executors) and the Spark jobs that fit and apply them."""

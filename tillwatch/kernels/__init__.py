"""NumPy kernels that run inside Spark tasks, one Arrow batch at a time."""

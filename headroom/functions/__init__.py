"""Column expressions and small NumPy kernels used inside Spark tasks."""

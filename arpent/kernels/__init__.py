"""NumPy kernels that operators run inside a task, on groups that Spark has already split to a bounded size."""

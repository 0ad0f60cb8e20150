"""Array kernels that run within a single Spark task, on a batch or group of bounded size."""

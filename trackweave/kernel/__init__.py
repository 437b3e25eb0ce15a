"""Matrix operations with no Spark built-in equivalent, run on Arrow batches inside tasks."""

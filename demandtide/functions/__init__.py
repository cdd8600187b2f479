"""Column expressions composed entirely of Spark built-ins, so they run inside generated code."""

"""Column expressions that use only Spark built-ins, so that they run inside generated code."""

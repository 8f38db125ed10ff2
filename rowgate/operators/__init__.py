"""DataFrame operators: validation, counting, profiling, de-duplication, reports."""

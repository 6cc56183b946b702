"""Column expressions: day parsing, hourly arrays and error metrics."""

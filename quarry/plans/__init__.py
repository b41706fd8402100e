"""Reports and jobs composed from the operators: sales, workforce and data quality."""

"""Data quality checks for raw flight CSV lines and typed flight records."""

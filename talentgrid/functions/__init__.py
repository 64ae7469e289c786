"""Column expressions: hire-time parsing, CSV field handling, snapshot names, JSON checks."""

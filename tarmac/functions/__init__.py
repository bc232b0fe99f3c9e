"""Column expressions: flight-record parsing, Python-literal rendering and nested records."""

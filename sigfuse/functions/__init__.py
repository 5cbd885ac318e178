"""Column expressions: strict reading parsers, the status rule, commands and result text."""

"""Column expressions: JSON parsing, time formats and display labels."""

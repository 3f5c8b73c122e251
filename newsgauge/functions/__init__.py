"""Column functions: article schema and parsing, dates, text, scoring, UDFs."""

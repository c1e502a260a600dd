"""Column-level functions: typing of raw text, names, dates and request texts."""

"""DataFrame -> DataFrame operators: validation, windows, scoring, reports."""

"""Column-level functions: text normalisation, parsing, JSON records and the calendar."""

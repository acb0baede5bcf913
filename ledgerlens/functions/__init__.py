"""Column-level functions: parsing, cleaning, periods and text helpers."""

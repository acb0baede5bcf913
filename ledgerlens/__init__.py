"""Ledger analytics on PySpark.

Loads quarterly accounting statements of health insurers and the insurer
registry, keeps them clean and current, and answers ranking, quality and
search questions over them as lazy Spark DataFrames.
"""

__version__ = "0.1.0"

"""A PySpark medallion lakehouse (Bronze, Silver, Gold) for bank transactions, with fraud checks."""

__version__ = "0.1.0"

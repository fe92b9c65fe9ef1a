"""celltrace: pseudonymous 30-second location traces from telecom call detail records, on Spark."""

__version__ = "0.1.0"

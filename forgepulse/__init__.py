"""PySpark ingestion, storage and analytics for code repository activity feeds."""

__version__ = "0.1.0"

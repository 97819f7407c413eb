"""DataFrame transforms shared by ingestion, the dashboard and the reports."""

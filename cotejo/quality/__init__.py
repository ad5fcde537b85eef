"""Data quality reports for uploads: failures, their sources, trends and possible fixes."""

"""End-to-end jobs. Each takes a session and the folder holding the input tables
(``<root>/<table>.parquet``) or the files it reads, and returns the result DataFrame."""

"""Table scans, CSV readers and writers."""

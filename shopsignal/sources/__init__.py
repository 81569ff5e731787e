"""Reading and writing: CSV exports, message topics and stored tables."""

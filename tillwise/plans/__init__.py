"""End-to-end jobs that read from the given paths and write tables and reports."""

"""WARC (ISO 28500) support for archives that store each record as a separate gzip member."""

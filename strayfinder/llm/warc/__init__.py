"""Web archives in the WARC format (ISO 28500), uncompressed or with one gzip member per record."""

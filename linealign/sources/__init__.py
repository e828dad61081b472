"""Readers and writers: file listings, ALTO XML, editions, page scans, stage tables."""

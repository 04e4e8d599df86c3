"""Readers and sinks: landed catalog pages and detail responses, record dumps, snapshot tables."""

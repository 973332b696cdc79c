"""Bronze layer: ingest exported documents into string-typed tables."""

"""End-to-end jobs composed from the operators: curation, raw sync and batch replay."""

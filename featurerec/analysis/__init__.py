"""Reports on the catalog, recommendation lists and viewer engagement."""

"""DataFrame -> DataFrame operators: ingest, windowed counts, top-N, reports, sequences."""

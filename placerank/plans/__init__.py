"""The jobs: scoring and ranking, climatology, listing ingest, the fit model."""

"""The jobs: ingest and refresh, Gold history, reports and analyses over the registry."""

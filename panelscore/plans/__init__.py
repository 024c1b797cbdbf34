"""Query plans composed from the operators: scoring flows, reports, charts, dashboard measures,
ingest and the end-to-end pipelines."""

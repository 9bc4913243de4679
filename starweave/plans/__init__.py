"""The jobs: star-schema builders, incremental loads, reports, histories and checks."""

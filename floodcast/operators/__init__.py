"""DataFrame -> DataFrame building blocks of the readings, records, panel, model and scoring jobs."""

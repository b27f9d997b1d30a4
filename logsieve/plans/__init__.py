"""Multi-step jobs: cleaning one snapshot, change-data merge, the whole ETL
job and once-per-line ingestion of landed files."""

"""Raw tables, CSV ingest with lineage, retraction and table sinks."""

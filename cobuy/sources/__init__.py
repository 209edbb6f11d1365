"""Reading CSV exports, declared schemas, folder ingest, the snapshot table store, file listing."""

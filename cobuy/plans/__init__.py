"""End-to-end jobs: one job per query over an export folder, the daily refresh, incremental upkeep."""

"""Build, refresh, storage layout and maintenance operations for the persisted star schema."""

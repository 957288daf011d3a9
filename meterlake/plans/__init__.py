"""Jobs: whole runs over a folder of raw tables (refresh, upserts, named reports)."""

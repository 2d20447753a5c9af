"""Writers: staging overwrite, appends, keyed upserts, fan-out, CSV export and landing."""

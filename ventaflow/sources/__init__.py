"""Sources and sinks: raw extracts, the lookup sheet, the landing manifest,
delimited text reports and stage snapshots."""

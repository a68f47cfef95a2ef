"""Sources and sinks: raw files, stored tables, append-only logs and message topics."""

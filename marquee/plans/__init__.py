"""Jobs that write: sinks for the archive, listings, marts and quarantine, and the refresh."""

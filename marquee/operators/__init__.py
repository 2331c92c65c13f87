"""DataFrame -> DataFrame operators over events, listings and the archive."""

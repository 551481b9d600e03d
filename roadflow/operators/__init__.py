"""DataFrame-to-DataFrame operators; each handles all stations at once."""

"""DataFrame operators: graph searches, lookups, settlement and data checks."""

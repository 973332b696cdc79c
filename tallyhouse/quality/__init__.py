"""Data quality rules, the quality gate, quarantine, and profiling of data lost in cleaning and matching."""

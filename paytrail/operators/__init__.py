"""DataFrame-to-DataFrame operators: entries, ordered histories, the count trigger, the
profile table and data-quality checks."""

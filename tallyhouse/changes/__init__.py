"""Change data capture (CDC) for expenses: change history and incrementally maintained tables."""

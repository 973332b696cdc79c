"""Silver layer: the typed tables, the calendar dimension, and the wide table that joins them."""

"""Output shaping and delivery: bulk actions, bulk loads, dump exports and table writes."""

"""Feed readers and table publishing."""

"""Command-line interface. Each command is a function whose keyword parameters define its options."""

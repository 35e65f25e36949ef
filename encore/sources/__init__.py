"""Sources: raw line tables, the three line-family loaders, and table writes."""

"""DataFrame operators: cleaning, star building and joins, reports, mining."""

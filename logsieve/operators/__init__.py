"""DataFrame-to-DataFrame operators: rules, cleaning, reports, merges, layout."""

"""DataFrame operators: pay calculation, reports, checks, changes and dedupe."""

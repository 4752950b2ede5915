"""DataFrame-to-DataFrame operators: cleaning, sessionizing, marts, reports, checks."""

"""DataFrame-to-DataFrame operators: feeds, merges, sessions, deals, mart, reports and checks."""

"""DataFrame-to-DataFrame operators: cleaning, normalising, checks, shares, cohorts and tests."""

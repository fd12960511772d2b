"""DataFrame operators: cleaning, quality, reports, distributions, sampling,
zones, reconciliation and correction merges."""

"""DataFrame-in, DataFrame-out operators: cleaning, filters, aggregates, rankings,
trends and spatial surfaces."""

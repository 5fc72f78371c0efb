"""DataFrame-to-DataFrame building blocks: cleaning, features, checks, reports."""

"""DataFrame-to-DataFrame operators over the assessment tables."""

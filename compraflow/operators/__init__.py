"""DataFrame-in, DataFrame-out operators over releases, award rows and item rows."""

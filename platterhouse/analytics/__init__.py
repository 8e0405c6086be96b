"""Analytics queries over the staging models and the daily report."""

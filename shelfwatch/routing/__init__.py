"""Route report rows to stores: recipient groups that each subscribe to a set of prefixes."""

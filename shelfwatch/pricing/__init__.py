"""Price analysis: contract compliance, vendor comparison and price history."""

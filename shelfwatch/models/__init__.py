"""Models trained on the feed and history to validate new rows and impute missing values."""

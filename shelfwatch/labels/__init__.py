"""Label items as Add, Change or Delete, and build the report from those labels."""

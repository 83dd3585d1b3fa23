"""Entity resolution for products and manufacturers, and schema matching for columns."""

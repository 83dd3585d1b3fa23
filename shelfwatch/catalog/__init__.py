"""Item catalog cleanup, updates and reconciliation against the item history."""

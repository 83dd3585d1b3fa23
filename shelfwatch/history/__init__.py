"""Item and assortment analytics based on the item database's action log."""

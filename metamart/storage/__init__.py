"""Storage layer for scratch tables, the mart store and the serving stores."""

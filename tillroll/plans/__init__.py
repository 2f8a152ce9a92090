"""Composed jobs: layer refreshes, exports and the named analytical queries."""

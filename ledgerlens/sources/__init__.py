"""Reading source tables, parsing gateway exports and storing results."""

from ledgerlens.sources.tables import Tables

__all__ = ["Tables"]

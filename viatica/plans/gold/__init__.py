"""The Gold layer: reports on spend, payments, fares and destinations."""

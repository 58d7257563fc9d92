"""Findings and samples for auditors."""

"""Readers for ZIP archives, extracted folders and the delimited files inside them."""

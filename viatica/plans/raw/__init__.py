"""Raw layer: validate deliveries and store their text unchanged."""

"""Graph analytics on travellers and places."""

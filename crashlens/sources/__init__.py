"""Reading and writing crash extracts, and the shared working folder."""

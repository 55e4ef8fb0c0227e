"""Reading logs and writing tables, text files and fitted state."""

"""Reading and writing tables, topics and text files."""

"""Reading staged files and tables, writing tables."""

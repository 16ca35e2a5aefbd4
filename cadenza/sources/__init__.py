"""Reading raw tables and writing prepared ones."""

"""Column transforms for raw text fields."""

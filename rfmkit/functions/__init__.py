"""Column functions: date encodings, band scoring and profile ids."""

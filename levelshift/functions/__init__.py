"""Column functions: validity checks, CSV field parsing and reproducible random draws."""

"""Column expressions: exact money, calendar attributes and text conforming."""

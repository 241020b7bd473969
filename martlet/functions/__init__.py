"""Column functions for value parsing, date arithmetic, money, CSV parsing and business rules."""

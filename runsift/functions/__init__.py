"""Column expressions: type conversion, JSON documents, search predicates and time slots."""

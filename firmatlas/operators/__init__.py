"""Domain-agnostic DataFrame operators that stay fast under key skew."""

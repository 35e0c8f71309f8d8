"""Domain-agnostic DataFrame operators. All take their key columns as arguments."""

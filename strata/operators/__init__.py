"""Schema-agnostic DataFrame -> DataFrame operators."""

"""Schema-agnostic DataFrame transformations."""

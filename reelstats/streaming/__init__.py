"""Aggregates kept current while ratings (or raw rating lines) arrive as files."""

__all__ = [
]

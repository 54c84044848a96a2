"""Distributed text sinks (Markdown and Typst tables) and the multi-output publish job."""

__all__ = []

"""Readers, validators and generators for the library's input tables."""

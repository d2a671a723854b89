"""Readers for the input tables, and parsers that turn raw vendor responses into typed rows."""

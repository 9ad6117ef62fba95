"""Readers that parse tables, text logs, HTTP captures and POST payloads into typed rows."""

"""Readers that turn tables, CSV exports, requests and topics into typed rows."""

"""Readers for the stored tables and raw JSON documents."""

"""Readers for warehouse tables, landed responses and topics."""

"""Readers of landed data: tables, expense exports, payloads, revenue files and report pages."""

"""Decoders that turn landed payloads (JSON bodies, workbook bytes) into rows."""

"""Structured Streaming jobs over OCR output as it lands."""

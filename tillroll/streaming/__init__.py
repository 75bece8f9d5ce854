"""Structured Streaming jobs over the page and body logs. Each processes all available data and stops.

Pages and bodies can arrive months late and must still be processed, so no job uses a watermark. State that
would grow without bound is persisted in tables instead of executor memory.
"""

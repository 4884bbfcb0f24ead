"""Readers and writers: raw exchange tables, candle files, caches, paged clients."""

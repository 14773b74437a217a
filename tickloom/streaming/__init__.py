"""Structured Streaming jobs that process feed frames.

These jobs accept arbitrarily late ticks, so they use no watermark. State that grows with tick
volume is stored in tables instead of executor memory, and each micro-batch reads only the range
it affects. Every job resumes from its own directory after a restart.
"""

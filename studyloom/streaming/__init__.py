"""Live tables: the batch derivations, maintained incrementally with Structured Streaming.

Clinical records can arrive months late and must still be included, so there are no watermarks.
Each table converges to its batch counterpart regardless of arrival order or batch boundaries.
"""

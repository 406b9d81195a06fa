"""Structured Streaming versions of the analyses. Each resumes from its checkpoint on restart."""

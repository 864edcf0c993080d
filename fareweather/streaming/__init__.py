"""Streaming jobs that update tables as files arrive. Each resumes from its checkpoint."""

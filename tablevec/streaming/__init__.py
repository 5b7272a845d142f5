"""Streaming jobs that update their output as files arrive and resume from checkpoints."""

"""Long-running Structured Streaming jobs. Each checkpoints its progress to a folder and resumes from it."""

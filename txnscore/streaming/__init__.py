"""End-to-end streaming jobs. Each stores its checkpoint in its output folder and resumes from it."""

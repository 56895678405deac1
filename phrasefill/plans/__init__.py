"""End-to-end batch jobs. Each takes named input and output paths, saves its
outputs, and returns the main output read back from storage."""

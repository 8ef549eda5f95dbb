"""End-to-end jobs: each takes its inputs and an output folder, and publishes its results there."""

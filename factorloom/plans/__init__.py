"""End-to-end jobs that combine the operators and save their results."""

"""End-to-end batch jobs that read input, chain operators and models, and write or report."""

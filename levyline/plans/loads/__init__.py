"""End-to-end loads, from delivered files to the data mart."""

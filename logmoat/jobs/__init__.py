"""End-to-end batch jobs that process input rows and write the results to storage."""

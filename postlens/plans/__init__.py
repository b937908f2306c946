"""End-to-end batch jobs, from input tables to published outputs."""

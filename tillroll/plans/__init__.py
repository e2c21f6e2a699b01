"""End-to-end batch jobs that read input paths and write output a rerun can safely overwrite."""

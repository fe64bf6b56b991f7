"""Column expressions shared by batch and streaming code. None of them runs a job."""
